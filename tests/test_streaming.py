"""Tests that live table results are independent of input order, batching and restarts."""

import os
import random
import shutil
import time
from collections import defaultdict
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    make_game,
    collect_sorted_rows,
    session_settings,
)
from tipoff.core.keyed_table import BucketSpec, KeyedTable
from tipoff.plans.live import LIVE_TABLES, follow
from tipoff.queries import brackets, features, streams, streams_sql
from tipoff.sources.tables import SourceTables
from tipoff.streaming.live_table import read_previous_rows
from tipoff.streaming.results_feed import LiveStandings


class FileStreamFeed:
    """A copy of the source tables where one table starts empty and is populated file by file."""

    def __init__(self, dataset_dir: str, name: str, target_dir: Path):
        shutil.copytree(
            dataset_dir, target_dir, ignore=shutil.ignore_patterns(f"{name}.parquet")
        )
        target_dir.chmod(0o755)
        self.source = str(target_dir)
        self.inbox = target_dir / f"{name}.parquet"
        self.inbox.mkdir()
        self.rows = pq.read_table(f"{dataset_dir}/{name}.parquet")

    def shuffled_parts(self, n_batches: int) -> list:
        indices = random.Random(5).sample(range(len(self.rows)), len(self.rows))
        return [self.rows.take(indices[start::n_batches]) for start in range(n_batches)]

    def deliver(self, rows) -> None:
        """Add a file backdated a month before the previous one, as if restored from an archive."""
        file_index = len(list(self.inbox.iterdir()))
        temp_path = self.inbox.parent / "partial"
        mtime = time.time() - file_index * 30 * 86_400
        pq.write_table(rows, temp_path)
        os.utime(temp_path, (mtime, mtime))
        temp_path.rename(self.inbox / f"{file_index}.parquet")


def fail_after_next_upsert(monkeypatch):
    """Simulate a crash after a micro-batch is partially written but before Spark commits it."""
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(table, rows, version):
        original_upsert(table, rows, version)
        monkeypatch.undo()
        raise RuntimeError("power cut")

    monkeypatch.setattr(KeyedTable, "upsert", upsert_then_fail)


@pytest.mark.parametrize(
    ("table", "feed_name", "sql"),
    [
        ("games", "regular_games", streams_sql.STREAM_LATEST_GAMES),
        ("standings", "regular_games", streams_sql.STREAM_SEASON_RECORDS),
        ("lateness", "regular_games", streams_sql.STREAM_FEED_LATENESS),
        ("contest", "tourney_games", streams_sql.STREAM_SUBMISSION_LOG_LOSS),
        ("brackets", "tourney_games", streams_sql.STREAM_LIVE_BRACKETS),
    ],
    ids=["games", "standings", "lateness", "contest", "brackets"],
)
def test_results_match_sql_after_out_of_order_batches_and_crash(
    spark, messy, tmp_path, monkeypatch, table, feed_name, sql
):
    feed = FileStreamFeed(messy, feed_name, tmp_path / "source")
    output_dir = str(tmp_path / "output")
    first_batch, second_batch, third_batch = feed.shuffled_parts(3)
    feed.deliver(first_batch)
    follow(spark, table, feed.source, output_dir)

    feed.deliver(second_batch)
    fail_after_next_upsert(monkeypatch)
    with pytest.raises(StreamingQueryException, match="power cut"):
        follow(spark, table, feed.source, output_dir)

    feed.deliver(third_batch)
    follow(spark, table, feed.source, output_dir)
    assert_matches_sql(follow(spark, table, feed.source, output_dir), sql, messy)


def test_correction_retracts_previous_win_loss_and_game_day(spark, empty, tmp_path):
    feed = FileStreamFeed(empty, "regular_games", tmp_path / "source")
    standings = LiveStandings(spark, str(tmp_path / "output"))
    query = standings.start(SourceTables(spark, feed.source).stream("regular_games"))

    def process_batch(*records):
        feed.deliver(make_arrow_table("regular_games", list(records)))
        query.processAllAvailable()
        return standings.read().drop("season")

    try:
        initial_games = [make_game(1, 7, 8, day_num=5), make_game(2, 7, 9, day_num=30)]
        assert_rows(
            process_batch(*initial_games),
            [(7, 2, 0, 1.0, 30), (8, 0, 1, 0.0, 5), (9, 0, 1, 0.0, 30)],
        )
        corrected = [(7, 1, 1, 0.5, 5), (8, 1, 1, 0.5, 5)]
        assert_rows(
            process_batch(
                make_game(2, 8, 7, day_num=3, received_at=datetime(2024, 1, 1))
            ),
            corrected,
        )
        assert_rows(
            process_batch(make_game(2, 9, 8, received_at=datetime(2022, 1, 1))),
            corrected,
        )
    finally:
        query.stop()


@pytest.mark.parametrize(
    ("table", "feed_name", "most_buckets"),
    [("standings", "regular_games", 2), ("contest", "tourney_games", 1)]
    + [("games", "regular_games", 1), ("brackets", "tourney_games", 1)],
)
def test_single_game_batch_reads_only_affected_buckets(
    spark, one_league, tmp_path, monkeypatch, table, feed_name, most_buckets
):
    feed = FileStreamFeed(one_league, feed_name, tmp_path / "source")
    output_dir = tmp_path / "output"
    feed.deliver(feed.rows[:-1])
    follow(spark, table, feed.source, str(output_dir))
    feed.deliver(feed.rows[-1:])

    original_read = KeyedTable.read
    buckets_read = defaultdict(set)

    def read_spy(keyed_table, *args, **kwargs):
        df = original_read(keyed_table, *args, **kwargs)
        buckets_read[keyed_table.path] |= {
            path.split("/")[-2] for path in df.inputFiles()
        }
        return df

    monkeypatch.setattr(KeyedTable, "read", read_spy)
    monkeypatch.setattr(LIVE_TABLES[table][0], "read", lambda _: None)
    follow(spark, table, feed.source, str(output_dir))
    assert all(len(buckets) <= most_buckets for buckets in buckets_read.values())
    assert len(list(output_dir.glob("reduced/changes-*2/bucket=*"))) == 1
    assert "RocksDB" in (output_dir / "checkpoint" / "offsets" / "0").read_text()


def test_rows_scanned_for_small_batch_stay_bounded_as_table_grows(spark, tmp_path):
    def count_scanned_rows(n_games: int) -> int:
        games_df = spark.range(n_games).selectExpr(
            "id AS game_id", "id % 133 AS day_num"
        )
        table_dir = str(tmp_path / str(n_games))
        key_cols = ["game_id"]
        keyed_table = KeyedTable(
            spark, table_dir, key_cols, buckets=BucketSpec(key_cols, 16)
        )
        keyed_table.upsert(games_df, 0)
        with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            previous_df = read_previous_rows(
                keyed_table, games_df.where(f"game_id % {n_games // 100} = 7"), 1
            )
            assert len(previous_df.collect()) == 100
        scan = previous_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(3_000_000) < 1.3 * count_scanned_rows(300_000)


def test_predicted_brackets_are_written_before_any_results_arrive(
    spark, messy, tmp_path
):
    feed = FileStreamFeed(messy, "tourney_games", tmp_path / "source")
    live_df = follow(spark, "brackets", feed.source, str(tmp_path / "output"))
    predicted_df = brackets.resolve_brackets(spark, messy)
    assert collect_sorted_rows(live_df.drop("decided_by")) == collect_sorted_rows(
        predicted_df.drop("model_wp")
    )


def test_pair_scoring_is_idempotent_and_reuses_model(
    spark, one_league, tmp_path, monkeypatch
):
    feed = FileStreamFeed(one_league, "candidate_pairs", tmp_path / "source")
    output_dir = str(tmp_path / "out")
    first_batch, second_batch = feed.shuffled_parts(2)
    feed.deliver(first_batch)
    follow(spark, "scores", feed.source, output_dir)
    model_files = sorted((tmp_path / "out" / "forest").rglob("*.parquet"))

    feed.deliver(second_batch)
    feed.deliver(first_batch)
    fail_after_next_upsert(monkeypatch)
    with pytest.raises(StreamingQueryException, match="power cut"):
        follow(spark, "scores", feed.source, output_dir)

    resumed_df = follow(spark, "scores", feed.source, output_dir)
    assert collect_sorted_rows(resumed_df) == collect_sorted_rows(
        streams.stream_score_pairs(spark, one_league)
    )
    assert sorted((tmp_path / "out" / "forest").rglob("*.parquet")) == model_files


def test_streaming_scores_correlate_with_seed_difference(spark, ten_leagues):
    scored_pdf = streams.stream_score_pairs(spark, ten_leagues).toPandas()
    matrix_pdf = features.scoring_matrix(spark, ten_leagues).toPandas()
    joined_pdf = scored_pdf.merge(
        matrix_pdf, on="pair_id", how="outer", suffixes=("", "_listed"), validate="1:1"
    )
    assert len(joined_pdf) == len(scored_pdf) == len(matrix_pdf)
    has_null_feature = joined_pdf.filter(regex="_(lower|higher)$").isna().any(axis=1)
    assert joined_pdf.model_wp.isna().equals(has_null_feature)
    assert (
        joined_pdf.model_wp.corr(joined_pdf.seed_num_higher - joined_pdf.seed_num_lower)
        > 0.6
    )
    assert (joined_pdf.winner_id == joined_pdf.lower_id).equals(
        joined_pdf.model_wp > 0.5
    )


def test_large_forest_scores_stream_and_is_reused_on_restart(
    spark, one_league, tmp_path, monkeypatch
):
    monkeypatch.setattr("tipoff.forest.points.SPARK_ML_ROW_TREES", 0)
    feed = FileStreamFeed(one_league, "candidate_pairs", tmp_path / "source")
    output_dir = tmp_path / "out"
    model_files = []
    for batch in feed.shuffled_parts(2):
        feed.deliver(batch)
        resumed_df = follow(spark, "scores", feed.source, str(output_dir))
        model_files.append(sorted((output_dir / "forest" / "trees").rglob("*.parquet")))
    assert model_files[0] == model_files[1] != []
    assert collect_sorted_rows(resumed_df) == collect_sorted_rows(
        streams.stream_score_pairs(spark, one_league)
    )


def test_latest_games_counts_distinct_versions_without_state_store(
    spark, empty, tmp_path
):
    feed = FileStreamFeed(empty, "regular_games", tmp_path / "source")
    output_dir = tmp_path / "output"

    def process_batch(*records):
        feed.deliver(make_arrow_table("regular_games", list(records)))
        games_df = follow(spark, "games", feed.source, str(output_dir))
        return games_df.select("game_id", "w_score", "n_versions")

    game_v1, game_v2, game_v3 = (
        make_game(1, 7, 8, w_score=score, received_at=datetime(2021, 1, day))
        for day, score in [(1, 70), (2, 71), (3, None)]
    )
    assert_rows(process_batch(game_v1, game_v3, game_v3), [(1, None, 2)])
    assert_rows(
        process_batch(game_v1, game_v2, make_game(2, 7, 9)), [(1, None, 3), (2, 70, 1)]
    )
    assert not (output_dir / "checkpoint" / "state").exists()
