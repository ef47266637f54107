"""Tests for reading source tables, saving results and storing intermediate data."""

from types import SimpleNamespace

import pytest
from pyspark.sql import SparkSession

from tests.support import assert_rows, get_executed_plan
from tipoff.core import files, storage
from tipoff.core.keyed_table import BucketSpec, KeyedTable
from tipoff.core.settings import preferring
from tipoff.core.workspace import Workspace
from tipoff.sources.tables import SourceTables


def test_csv_columns_are_matched_by_name_and_missing_values_are_null(spark, tmp_path):
    (tmp_path / "candidate_pairs.csv").write_text(
        'stage,remark,pred,pair_id,league_id\n1,x,NA,"a,""b""",3\n2,y,,c,4\n'
    )
    pairs_df = SourceTables(spark, str(tmp_path)).candidate_pairs
    assert pairs_df.columns == ["pair_id", "pred", "stage", "league_id"]
    assert_rows(pairs_df, [('a,"b"', None, 1, 3), ("c", None, 2, 4)])


def test_partitioned_game_log_preserves_schema_and_prunes_partitions(
    spark, one_league, tmp_path
):
    games_df = SourceTables(spark, one_league).regular_games
    games_df.write.partitionBy("season").parquet(
        str(tmp_path / "regular_games.parquet")
    )
    tables = SourceTables(spark, str(tmp_path))
    assert (
        tables.regular_games.dtypes
        == tables.stream("regular_games").dtypes
        == games_df.dtypes
    )
    season_df = tables.regular_games.where("season = 2022")
    assert "PartitionFilters: [isnotnull(season" in get_executed_plan(season_df)
    assert_rows(season_df, games_df.where("season = 2022").collect())


def test_errors_name_the_missing_table_or_column(spark, tmp_path):
    (tmp_path / "teams.csv").write_text(
        "team_id,league_id,first_d1_season,last_d1_season\n"
    )
    tables = SourceTables(spark, str(tmp_path))
    with pytest.raises(ValueError, match="team_name"):
        tables.read("teams")
    with pytest.raises(FileNotFoundError, match="seasons"):
        tables.read("seasons")


def test_load_table_requires_success_marker(spark, tmp_path):
    storage.save_table(spark.range(3), str(tmp_path))
    assert storage.load_table(spark, str(tmp_path)).count() == 3
    (tmp_path / "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError):
        storage.load_table(spark, str(tmp_path))


def test_save_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            storage.save_table(spark.range(3), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_save_table_can_be_retried_after_failed_write(spark, tmp_path):
    with pytest.raises(Exception, match="disk full"):
        storage.save_table(
            spark.range(3).where("raise_error('disk full') IS NULL"), str(tmp_path)
        )
    assert storage.save_table(spark.range(3), str(tmp_path)).count() == 3


def test_failed_overwrite_preserves_table_and_leaves_no_temp_files(spark, tmp_path):
    path = str(tmp_path / "numbers")
    storage.save_table(spark.range(3), path)
    failing_df = spark.range(100).where("id < 99 OR raise_error('disk full') IS NULL")
    with pytest.raises(Exception, match="disk full"):
        storage.save_table(failing_df.coalesce(1), path)
    assert_rows(storage.load_table(spark, path), [(0,), (1,), (2,)])
    assert [entry.name for entry in tmp_path.iterdir()] == ["numbers"]


def test_overwrite_interrupted_between_renames_loses_no_data(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "numbers")
    storage.save_table(spark.range(3), path)

    def fail_on_final_rename(spark, source, target):
        if target == path:
            raise OSError("stopped")
        files.rename(spark, source, target)

    with monkeypatch.context() as patch:
        patch.setattr(storage, "rename", fail_on_final_rename)
        for _ in range(2):
            with pytest.raises(OSError, match="stopped"):
                storage.save_table(spark.range(5), path)
            assert storage.load_table(spark, path).count() == 3
    storage.save_table(spark.range(7), path)
    assert storage.load_table(spark, path).count() == 7
    (tmp_path / "numbers" / "_SUCCESS").unlink()
    assert not storage.is_committed(spark, path)


def test_save_table_can_overwrite_its_input_and_retains_history(spark, tmp_path):
    path = str(tmp_path / "numbers")
    numbers_df = storage.save_table(spark.range(2), path).cache()
    assert_rows(
        storage.save_table(numbers_df.selectExpr("id + 10 AS id"), path), [(10,), (11,)]
    )
    [previous_version_dir] = (tmp_path / ".numbers.history").glob("*/")
    assert_rows(spark.read.parquet(str(previous_version_dir)), [(0,), (1,)])


def test_intermediate_results_use_configured_checkpoint_dir(spark, tmp_path):
    original_dir = spark.conf.get("spark.checkpoint.dir")
    # On a running session, this config can only be changed through the session builder.
    SparkSession.builder.config("spark.checkpoint.dir", str(tmp_path)).getOrCreate()
    try:
        materialized_dfs = [
            storage.checkpoint(spark.range(3)),
            storage.measured(spark.range(3)),
        ]
    finally:
        SparkSession.builder.config("spark.checkpoint.dir", original_dir).getOrCreate()
    assert sorted(path.name.split("-")[0] for path in tmp_path.glob("*/*")) == [
        "rdd",
        "table",
    ]
    assert [df.count() for df in materialized_dfs] == [3, 3]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_keyed_table_upserts_match_dict_updates_across_snapshots(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"], snapshot_every=3)
    updates = [
        {1: "a", 2: "b"},
        {2: None},
        {},
        {3: "c", 1: "d"},
        {3: "e"},
        {3: "f", 4: "g"},
    ]
    history = []
    for version, update in enumerate(updates):
        for _ in range(2):
            keyed_table.upsert(
                spark.createDataFrame(update.items(), "key int, value string"), version
            )
        history.append({**(history[-1] if history else {}), **update})
        assert_rows(keyed_table.read(), history[-1].items())
        if version:
            assert_rows(keyed_table.read(as_of=version - 1), history[-2].items())
    active_dirs = {"snapshot-0000000003", "changes-0000000004", "changes-0000000005"}
    assert {
        path.split("/")[-2] for path in keyed_table.read().inputFiles()
    } == active_dirs
    assert {directory.name for directory in tmp_path.glob("*-*")} == active_dirs
    with pytest.raises(ValueError, match="already at version 5"):
        keyed_table.upsert(keyed_table.read(), 4)


def test_compacts_only_hot_bucket_and_retains_files_from_previous_runs(spark, tmp_path):
    def make_df(update: dict):
        return spark.createDataFrame(update.items(), "key int, value int")

    def open_table() -> KeyedTable:
        return KeyedTable(spark, str(tmp_path), ["key"], 2, BucketSpec(["key"], 4))

    expected = dict.fromkeys(range(20), 0)
    open_table().upsert(make_df(expected), 0)
    open_table().upsert(make_df({7: 1}), 1)
    keyed_table = open_table()
    for version in range(2, 6):
        keyed_table.upsert(make_df({7: version}), version)
    assert_rows(keyed_table.read(), (expected | {7: 5}).items())

    [hot_bucket] = keyed_table.buckets.of(make_df({7: 0}))
    bucket_counts = {
        directory.name: len(list(directory.glob("bucket=*")))
        for directory in tmp_path.glob("*-*")
    }
    assert bucket_counts == {
        "snapshot-0000000000": 4,
        "changes-0000000001": 1,
        "changes-0000000004": 1,
        "snapshot-0000000004": 1,
        "changes-0000000005": 1,
    }
    assert all(
        f"/bucket={hot_bucket}/" in path
        for path in keyed_table.read(buckets=[hot_bucket]).inputFiles()
    )


def test_workspace_deletes_temp_tables_and_retains_result(spark):
    with Workspace(spark) as workspace:
        temp_df = workspace.store(spark.range(5))
        [first_file, *_] = temp_df.inputFiles()
        result_df = workspace.keep(temp_df.where("id > 2"))
    assert not files.exists(spark, first_file)
    assert_rows(result_df, [(3,), (4,)])


def test_preferred_config_does_not_override_session_config(spark):
    with preferring(spark, "tipoff.example", "a"), preferring(
        spark, "tipoff.example", "a"
    ):
        with preferring(spark, "spark.sql.shuffle.partitions", "3"):
            assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("tipoff.example") == "a"
    assert spark.conf.get("tipoff.example", None) is None


def test_directory_fingerprint_changes_when_tables_change(spark, tmp_path):
    (tmp_path / "teams.csv").write_text("a")
    original_fingerprint = files.fingerprint_directory(spark, str(tmp_path))
    assert files.fingerprint_directory(spark, str(tmp_path)) == original_fingerprint
    (tmp_path / "teams.csv").write_text("ab")
    assert files.fingerprint_directory(spark, str(tmp_path)) != original_fingerprint
