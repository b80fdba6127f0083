from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swayline.folders import (
    CHECKPOINT_DIR,
    require_empty_working_folder,
    materialize,
    create_scratch_folder,
    scratch_scope,
    resolve_working_folder,
)
from swayline.operators.lateness import compute_corrections
from swayline.operators.windows import sum_ticks
from swayline.plans import backfills, landed_files, window_tables
from swayline.sinks.readings import ValidatedLines
from swayline.sinks.reports import read_latest_report
from swayline.sinks.tables import UpsertTable, AppendOnlyTable
from tests.helpers import START_MS, at, row_multiset, read_files, table, write_table

SCHEMA = "key string, version int, value string"


@pytest.fixture
def keyed(work) -> UpsertTable:
    return UpsertTable(work / "table", StructType.fromDDL(SCHEMA), ["key"])


def rows(spark, *values):
    return spark.createDataFrame(list(values), SCHEMA)


def test_append_is_idempotent_for_same_batch_id(spark, work):
    first_df = rows(spark, ("a", 1, "first"))
    AppendOnlyTable(work, first_df.schema).append_trigger(first_df, 0)
    files_before = read_files(work)
    AppendOnlyTable(work, first_df.schema).append_trigger(
        rows(spark, ("a", 1, "again")), 0
    )
    assert read_files(work) == files_before


def test_failed_write_leaves_table_unchanged(spark, keyed):
    keyed.upsert(rows(spark, ("a", 1, "kept")))
    failing_df = rows(spark, ("a", 2, "lost")).withColumn(
        "value", F.raise_error("no").cast("string")
    )
    with pytest.raises(SparkRuntimeException):
        keyed.replace(failing_df.coalesce(1))
    assert row_multiset(keyed.current()) == Counter([("a", 1, "kept")])


def test_upserts_replace_rows_before_and_after_compaction(spark, keyed):
    keyed.upsert(rows(spark, ("a", 1, "old"), (None, 1, "old"), ("b", 1, "old")))
    keyed.upsert(rows(spark, ("a", 2, None)))
    keyed.compact()
    keyed.upsert(rows(spark, (None, 0, "new"), ("c", 1, "new")))
    expected = [("a", 2, None), (None, 0, "new"), ("b", 1, "old"), ("c", 1, "new")]
    assert row_multiset(keyed.current()) == Counter(expected)
    assert len(keyed.superseded()) == 2


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0, 1)])
def test_merge_is_idempotent_and_order_independent(spark, keyed, order):
    loads = [
        rows(spark, ("a", 1, "low"), ("a", 5, None), ("b", None, "low")),
        rows(spark, ("a", 3, "middle"), ("b", -1, "high"), ("c", 1, "only")),
    ]
    for i in order:
        keyed.merge(loads[i], version=["version"])
    assert row_multiset(keyed.current()) == Counter(
        [("a", 5, None), ("b", -1, "high"), ("c", 1, "only")]
    )


def test_backfill_overwrites_target_table(spark, tmp_path, work):
    for row_no in (1, 2):
        data_dir = write_table(
            tmp_path, "accel_readings", [(row_no, 0, "P", 3.0, 4.0, 0.0)]
        )
        backfilled_df = backfills.magnitude_backfill(spark, data_dir, work.path)
    assert row_multiset(backfilled_df.select("row_no", "mag")) == Counter(
        [(1, 5.0), (2, 5.0)]
    )


def test_merging_reprocessed_or_out_of_order_files_leaves_readings_unchanged(
    spark, tmp_path, work
):
    raw_rows = [(1, START_MS, "P", 1.0, 0.0, 0.0), (2, START_MS, "Q", 1.0, 0.0, 0.0)]
    write_table(tmp_path, "accel_readings", [*raw_rows, (3, None, "P", 1.0, 0.0, 0.0)])
    newer_file = (
        1,
        "P",
        2,
        at(9),
        f"{START_MS},P,2,0,0\n{START_MS},R,2,0,0\nnot a reading",
    )
    older_file = (2, "P", 1, at(1), f"{START_MS},P,3,0,0")
    expected = Counter(
        [("P", 2.0, "updated"), ("Q", 1.0, "kept"), ("R", 2.0, "inserted")]
    )

    for file, skipped_row_count in ((newer_file, 1), (older_file, 0)):
        data_dir = write_table(tmp_path, "landed_files", [file])
        merged_df = landed_files.readings_upsert(spark, data_dir, work.path)
        assert row_multiset(merged_df.select("pid", "x", "action")) == expected
        assert read_latest_report(work) == {
            "raw_rows_left_out": skipped_row_count,
            "lines_left_out": 1,
        }


def test_accepted_lines_are_stored_as_typed_columns(spark, tmp_path, work):
    body = f"time,pid,x,y,z\n\n{START_MS},P,1,2,3"
    data_dir = write_table(tmp_path, "landed_files", [(7, "P", 1, at(0), body)])
    landed_files.landed_line_quarantine(spark, data_dir, work.path)
    accepted_df = ValidatedLines(work / "lines").accepted()
    assert row_multiset(accepted_df) == Counter([(7, 3, at(0), "P", 1.0, 2.0, 3.0)])
    assert read_latest_report(work) == {"accepted_lines": 1, "rejected_lines": 1}


def test_updates_with_missing_window_bounds_are_counted_as_rejected(
    spark, tmp_path, work
):
    windows = [
        None,
        {"start_ts": at(0), "end_ts": None},
        {"start_ts": at(0), "end_ts": at(30)},
    ]
    updates = [(i, "sums", window, 1) for i, window in enumerate(windows)]
    data_dir = write_table(tmp_path, "window_updates", updates)
    assert (
        window_tables.window_table_upsert(spark, data_dir, work.path, loads=3).count()
        == 1
    )
    assert read_latest_report(work) == {"accepted_updates": 1, "rejected_updates": 2}


def test_late_data_correction_is_idempotent(spark, work):
    ticks = [(1, at(0), 5, 1), (1, at(1), None, 9), (1, at(30), 2, 1), (2, at(0), 7, 9)]
    history_df = table(spark, "rate_ticks", ticks)
    streamed_df = sum_ticks(
        history_df.filter("delivery_no = 1"), keys=["source_id"]
    ).withColumns({"streamed_sum": F.col("sum_value"), "action": F.lit("unchanged")})
    sums_table = UpsertTable(work, streamed_df.schema, ["source_id", "window_start"])
    sums_table.upsert(streamed_df)
    sums_table.upsert(compute_corrections(sums_table.current(), history_df))

    expected = [(5, 5, "updated"), (2, 2, "unchanged"), (None, 7, "inserted")]
    assert row_multiset(
        sums_table.current().select("streamed_sum", "sum_value", "action")
    ) == Counter(expected)
    assert compute_corrections(sums_table.current(), history_df).isEmpty()


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_scratch_scope_deletes_only_its_own_scratch_folders(spark, work):
    preexisting_dir = create_scratch_folder(spark, "test")
    with scratch_scope():
        scoped_dir = create_scratch_folder(spark, "test")
        explicit_dir = resolve_working_folder(spark, work.path, "test")
    assert (
        preexisting_dir.exists() and explicit_dir.exists() and not scoped_dir.exists()
    )


def test_non_empty_working_folder_is_rejected_and_unmodified(spark, work):
    work.write_note("earlier-result", "keep me")
    with pytest.raises(FileExistsError):
        require_empty_working_folder(spark, work.path, "test")
    assert work.read_note("earlier-result") == "keep me"
