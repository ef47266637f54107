"""Tests for drop folder ingestion jobs. The files are synthetic, some intentionally malformed."""

from tests.support import (
    assert_rows,
    drop,
    make_game,
    game_line,
    collect_sorted_rows,
    session_settings,
    table,
)
from tipoff.core.storage import load_table
from tipoff.operators import deliveries
from tipoff.plans import deliveries as jobs
from tipoff.sources.drop_folder import split_files_into_lines, read_lines
from tipoff.sources.schemas import GAME_SCHEMA


def make_game_csv(*lines: str) -> str:
    return "\n".join([",".join(GAME_SCHEMA), *lines])


def parse_accepted_games(spark, *reports):
    files = table(
        spark,
        "inbox_files",
        [(1, 1, "games.csv", make_game_csv(*map(game_line, reports)))],
    )
    return deliveries.get_accepted_games(
        deliveries.parse_game_lines(split_files_into_lines(files))
    )


def test_file_split_across_partitions_preserves_line_numbers_and_header(
    spark, tmp_path
):
    lines = [""] * 700 + ["a,b"] + [f"{i},é" * (i % 4) for i in range(1, 2000)]
    folder = drop(tmp_path, {"12/big +1%.csv": "\r\n".join(lines), "13/other.txt": "x"})
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        result = read_lines(spark, folder, "%.csv")
    expected = [
        (12, "big +1%.csv", 701, "a,b", ["a", "b"], line_no, line)
        for line_no, line in enumerate(lines, 1)
    ]
    assert_rows(result, expected)
    whole_file_df = table(
        spark, "inbox_files", [(12, 1, "big +1%.csv", "\r\n".join(lines))]
    )
    assert_rows(split_files_into_lines(whole_file_df), expected)


def test_files_with_same_name_and_folder_number_are_read_separately(spark, tmp_path):
    folder = drop(
        tmp_path, {"east/2021/towns.csv": "a\n1", "west/2021/towns.csv": "b\n2"}
    )
    lines = read_lines(spark, folder).select("header", "line_no", "line")
    assert_rows(lines, [("a", 1, "a"), ("a", 2, "1"), ("b", 1, "b"), ("b", 2, "2")])


def test_ingestion_is_idempotent(spark, tmp_path):
    valid_line = game_line(make_game(1, 7, 8))
    missing_id_line = game_line(make_game(None, 7, 8))
    files = {
        "5/games.csv": make_game_csv(
            valid_line, "", "1,2", valid_line.replace("70", "seventy"), missing_id_line
        ),
        "6/games.csv": f"id,season\n{valid_line}\n",
    }
    folder = drop(tmp_path / "drop", files)
    output_path = str(tmp_path / "output")
    for _ in range(2):
        jobs.ingest_game_files(spark, folder, output_path)
    assert_rows(
        load_table(spark, f"{output_path}/games"),
        [(5, 2, *map(make_game(1, 7, 8).get, GAME_SCHEMA))],
    )
    quarantined = [
        (5, 4, "field_count", "1,2"),
        (5, 5, "bad_number", valid_line.replace("70", "seventy")),
        (5, 6, "missing_key", missing_id_line),
        (6, 2, "bad_header", valid_line),
    ]
    assert_rows(load_table(spark, f"{output_path}/quarantine"), quarantined)


def test_patch_uses_only_last_line_and_is_idempotent(spark):
    games = table(
        spark,
        "regular_games",
        [make_game(1, 7, 8, w_ast=None, w_to=None, w_loc="")] * 2,
    )
    patches = parse_accepted_games(
        spark,
        make_game(1, 7, 8),
        make_game(1, 7, 8, w_ast=3, w_to=None, w_pf=1),
        make_game(1, 8, 7),
    )
    patched_once = deliveries.patch_games(games, patches)
    assert_rows(
        patched_once.select("w_ast", "w_to", "w_pf", "w_loc", "n_filled"),
        [(3, None, 10, "", 1)] * 2,
    )
    patched_twice = deliveries.patch_games(patched_once.drop("n_filled"), patches)
    assert collect_sorted_rows(patched_twice) == [
        (*row[:-1], 0) for row in collect_sorted_rows(patched_once)
    ]


def test_merge_is_idempotent_and_recovers_from_interrupted_write(spark, tmp_path):
    reports = table(
        spark, "regular_games", [make_game(game_id, 7, 8) for game_id in (1, 2, 3)]
    )
    delivered_games = parse_accepted_games(
        spark, make_game(2, 7, 8), make_game(3, 7, 8, w_ast=None), make_game(4, 8, 7)
    )

    def run_merge():
        merged = jobs.merge_delivered_games(reports, delivered_games, str(tmp_path))
        return merged.select("game_id", "w_ast", "action")

    expected = [
        (1, 10, "kept"),
        (2, 10, "confirmed"),
        (3, None, "updated"),
        (4, 10, "inserted"),
    ]
    assert_rows(run_merge(), expected)
    [success_marker] = tmp_path.glob("*/changes-*/_SUCCESS")
    success_marker.unlink()
    assert_rows(run_merge(), expected)
    assert_rows(
        run_merge(), [expected[0], *((*row[:2], "confirmed") for row in expected[1:])]
    )
