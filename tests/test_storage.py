"""Tests for table publishing, run snapshots and batch tables, including interrupted writes."""

from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error

from tallyboard.session import cached, clone_session, scratch_folder, shared_folder
from tallyboard.sources.folders import (
    MAX_OPEN_FILES,
    Folder,
    publish_table,
    write_clustered,
)
from tallyboard.sources.incremental import (
    COMPACTION_FAN_IN,
    BatchTable,
    KeyedTable,
    MonthTable,
)
from tallyboard.sources.json_messages import PARSER_SETTINGS
from tallyboard.sources.schemas import to_ddl
from tallyboard.sources.snapshots import list_runs, read_archive, write_snapshot
from tallyboard.sources.tables import scan_sales
from tests.support.results import (
    assert_results_equal,
    collect_result,
    get_physical_plan,
    rows,
    sorted_rows,
    stopped_before_commit,
)
from tests.support.tables import line

ID_SCHEMA = {"id": "bigint"}
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def test_failed_write_leaves_published_table_unchanged(spark, tmp_path):
    publish_table(spark.range(2), tmp_path / "table")
    failing_df = spark.range(2).select(
        raise_error("broken on purpose").cast("long").alias("id")
    )
    with pytest.raises(Exception, match="on purpose"):
        publish_table(failing_df, tmp_path / "table")
    assert sorted_rows(spark.read.parquet(str(tmp_path / "table"))) == [(0,), (1,)]


def test_publish_retains_previous_table_version(spark, tmp_path):
    publish_table(spark.range(1), tmp_path / "table")
    assert rows(publish_table(spark.range(1, 2), tmp_path / "table")) == [(1,)]
    (backup_path,) = (tmp_path / "_replaced").iterdir()
    assert rows(spark.read.parquet(str(backup_path))) == [(0,)]


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_publish_does_not_overwrite_unrelated_data(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="holds other data"):
        publish_table(spark.range(1), tmp_path / target)
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "40"})
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "50KB"})
    ids_df = spark.range(90_000, numPartitions=8)
    skewed_df = ids_df.selectExpr("id", "if(id % 3 = 0, 0, id % 40) as month")
    publish_table(skewed_df, tmp_path / "table", partition_by="month")

    # Spark splits whole shuffle partitions, so months colocated with the skewed one are split too.
    partition_by_month = dict(
        rows(skewed_df.selectExpr("month", "pmod(hash(month), 40)").distinct())
    )
    for month, partition in partition_by_month.items():
        file_count = len(list(tmp_path.glob(f"table/month={month}/*.parquet")))
        assert file_count > 2 if partition == partition_by_month[0] else file_count == 1


def test_clustered_write_handles_more_partitions_than_max_open_files(spark, tmp_path):
    ids_df = spark.range(500, numPartitions=1)
    df = ids_df.selectExpr("id", f"int(nullif(id % {3 * MAX_OPEN_FILES}, 0)) as month")
    write_clustered(df, str(tmp_path / "table"), "month")
    assert_results_equal(
        collect_result(spark.read.parquet(str(tmp_path / "table"))), collect_result(df)
    )


def test_clustered_write_preserves_session_state(spark, tmp_path):
    original_conf = spark.conf.getAll
    with cached(spark.range(4).selectExpr("id", "id % 2 as month")) as cached_df:
        write_clustered(cached_df, str(tmp_path / "table"), "month")
        assert cached_df.storageLevel.useMemory
    assert spark.conf.getAll == original_conf
    assert not spark.catalog.listTables("global_temp", "tallyboard*")


def test_cache_is_used_while_session_with_different_config_is_active(spark):
    ids_df = clone_session(spark, PARSER_SETTINGS).range(3)
    with cached(spark.range(2)), cached(
        ids_df.selectExpr("parse_json(string(id))")
    ) as parsed_df:
        spark.range(1).count()
        assert "InMemoryTableScan" in get_physical_plan(parsed_df.limit(1))
    assert not parsed_df.storageLevel.useMemory


def test_archive_orders_runs_by_time_and_overwrites_same_timestamp(spark, tmp_path):
    december = datetime(2024, 12, 1)
    january = datetime(2025, 1, 1, 9, 30)
    write_snapshot({"n": spark.range(1), "old": spark.range(1)}, tmp_path, january)
    write_snapshot({"n": spark.range(1, 2)}, tmp_path, december)
    write_snapshot({"n": spark.range(2, 3)}, tmp_path, january)
    archive_df = read_archive(spark, tmp_path, "n", ID_SCHEMA)
    assert sorted_rows(archive_df) == [(1, "120124_0000", 1), (2, "010125_0930", 2)]
    assert Folder(spark, tmp_path / "010125_0930").names() == ["n"]


def test_archive_excludes_uncommitted_run(spark, tmp_path):
    with stopped_before_commit("010125_0000"):
        write_snapshot({"n": spark.range(1)}, tmp_path, datetime(2025, 1, 1))
    assert list_runs(spark, tmp_path) == []


@pytest.mark.parametrize("format", ["parquet", "orc", "json", "csv"])
def test_snapshot_round_trip_preserves_data(spark, order_lines, tmp_path, format):
    names = [None, "", " NA ", 'a, "b"', "two\nlines", "back\\slash", "Crème 紙"]
    names += [r"\N", r"\\N", "N"]
    sales_df = scan_sales(
        spark, order_lines([line("2024-02-29", name, "0.10") for name in names])
    )
    write_snapshot({"sales": sales_df}, tmp_path, datetime(2025, 1, 1), format)
    (run,) = list_runs(spark, tmp_path)
    assert_results_equal(
        collect_result(run.read(spark, "sales")), collect_result(sales_df)
    )


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, tmp_path / "numbers", ID_SCHEMA)
    table.append(spark.range(1), batch=5)
    with stopped_before_commit("numbers"):
        table.append(spark.range(1, 2), batch=3)
    assert rows(table.read()) == [(0,)]
    for _ in range(2):
        table.append(spark.range(1, 2), batch=3)
    assert sorted_rows(table.read()) == [(0,), (1,)]
    assert table.applied_batches() == [5, 3]
    assert rows(table.read_batch(5)) == [(0,)]
    (uncommitted_folder,) = table.obsolete_folders()
    assert uncommitted_folder not in table.folders()


def test_replace_months_can_clear_a_partition_and_preserves_others(spark, tmp_path):
    schema = {"id": "bigint", "month": "date"}
    table = MonthTable(spark, tmp_path, schema)
    table.append(
        spark.createDataFrame([(1, JANUARY), (2, FEBRUARY), (3, None)], to_ddl(schema))
    )
    january_files = table.read_months([JANUARY]).inputFiles()
    table.replace_months(
        [FEBRUARY, None], spark.createDataFrame([(4, None)], to_ddl(schema))
    )
    assert sorted_rows(table.read()) == [(1, JANUARY), (4, None)]
    assert table.read_months([JANUARY]).inputFiles() == january_files


def test_compaction_keeps_latest_record_per_key(spark, tmp_path):
    schema = {"id": "bigint", "version": "bigint"}
    table = KeyedTable(spark, tmp_path, schema, ["id"], ["version"], max_layers=2)
    for num_keys, version in ((3, 1), (2, 5), (4, 2), (1, 3)):
        table.upsert(spark.range(num_keys).withColumn("version", lit(version)))
        assert len(table.folders()) <= 2
    assert sorted_rows(table.read()) == [(0, 5), (1, 5), (2, 2), (3, 2)]
    assert rows(table.read(keys=spark.range(1))) == [(0, 5)]


def test_key_lookup_prunes_buckets(spark, tmp_path):
    schema = {"id": "bigint", "version": "bigint"}
    table = KeyedTable(
        spark, tmp_path, schema, ["id"], ["version"], max_layers=2, buckets=8
    )
    for version, num_keys in enumerate((100, 1, 1)):
        table.upsert(spark.range(num_keys).withColumn("version", lit(version)))
    assert sorted_rows(table.read()) == [(0, 2), *((n, 0) for n in range(1, 100))]
    assert len(table.read().inputFiles()) == 8
    assert len(table.read(keys=spark.range(1)).inputFiles()) == 1


def test_table_compacts_batches_and_reads_without_listing_log(
    spark, tmp_path, monkeypatch
):
    schema = {"id": "bigint", "month": "date"}
    num_batches = COMPACTION_FAN_IN + 2
    for batch_id in range(num_batches):
        batch_df = spark.range(batch_id, batch_id + 1).withColumn("month", lit(JANUARY))
        MonthTable(spark, tmp_path, schema).append(batch_df, batch_id)
    monkeypatch.delattr(Folder, "names")
    table = MonthTable(spark, tmp_path, schema)
    assert len(table.folders()) == 3
    assert table.applied_batches() == list(range(num_batches))
    assert sorted_rows(table.read(), "id") == [
        (batch_id,) for batch_id in range(num_batches)
    ]
    assert rows(table.read_batch(num_batches - 1), "id") == [(num_batches - 1,)]


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    assert scratch_folder(spark, "job").startswith(shared_folder(spark))
    assert scratch_folder(spark, "job") != scratch_folder(spark, "job")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
