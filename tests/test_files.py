"""Tests for file I/O: exports, merged results, batch files and raw CSV ingestion."""

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from swayline.functions.names import to_safe_folder_name
from swayline.operators import skew
from swayline.plans import inspection, replays, result_files, window_tables
from swayline.session import required_settings
from swayline.sinks.merged_files import merge_groups
from swayline.sinks.named_files import concat_lines, write_chunks
from tests.awkward_tables import EDGE_CASE_KEYS
from tests.helpers import START_MS, at, row_multiset, read_files, write_table


def numbered_line():
    return F.col("id").cast("string")


def test_export_writes_one_json_file_per_table_and_never_overwrites(
    spark, tmp_path, work
):
    window = {"start_ts": at(0.000001), "end_ts": at(30)}
    updates = [
        (1, "first", window, 5),
        (2, "second", None, None),
        (3, "second", window, 6),
    ]
    data_dir = write_table(tmp_path, "window_updates", updates)
    window_tables.export_result_tables(spark, data_dir, work.path)

    exported_files = read_files(work)
    assert sorted(exported_files) == [
        "export/first/merged.json",
        "export/second/merged.json",
    ]
    assert json.loads(exported_files["export/first/merged.json"]) == {
        "update_id": 1,
        "query_name": "first",
        "window": {
            "start": "2024-03-10T02:00:00.000001",
            "end": "2024-03-10T02:00:30.000000",
        },
        "sum_value": 5,
    }
    with pytest.raises(FileExistsError):
        window_tables.export_result_tables(spark, data_dir, work.path)
    assert read_files(work) == exported_files


def test_compaction_overwrites_merged_file_and_preserves_source_files(spark, work):
    results_dir = Path(work.path) / "results" / "run 1+%"
    (results_dir / "old").mkdir(parents=True)
    (results_dir / "old" / "part-0.csv").write_text("stale,P,0\n")
    (results_dir / "notes.csv").write_text("other,P,0\n")

    for part_no in range(2):
        (results_dir / f"part-{part_no}.csv").write_text(f"t{part_no}, p ,\n")
        source_files = read_files(work / "results")
        merged_df = result_files.compact_result_folders(
            spark, str(results_dir.parent), work.path
        )
        assert read_files(work / "results") == source_files

    assert row_multiset(merged_df) == Counter(
        ("run 1+%", f"t{part_no}", " p ", None) for part_no in range(2)
    )
    (content,) = read_files(work / "merged").values()
    assert sorted(content.splitlines()) == [b"t0, p ,", b"t1, p ,"]


def test_hot_key_is_written_to_one_file_that_each_merge_overwrites(spark, work):
    for row_count in (1005, 300_000, 50):
        df = spark.range(row_count).withColumn(
            "key", F.expr("IF(id < 5, 'small', 'hot')")
        )
        with required_settings(spark, {"spark.sql.files.maxRecordsPerFile": 100}):
            assert merge_groups(df, "key", numbered_line(), work, "csv") == [
                "hot",
                "small",
            ]
        assert {
            name: sorted(map(int, text.split()))
            for name, text in read_files(work).items()
        } == {
            "small/merged.csv": [*range(5)],
            "hot/merged.csv": [*range(5, row_count)],
        }


def test_task_retry_after_write_leaves_complete_files_without_duplicates(spark, work):
    def fail_first_attempt(batches):
        consumed_batches = list(batches)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this attempt is lost")
        return iter(consumed_batches)

    df = spark.range(3000).withColumn("path", F.expr("concat(id div 1000, '.csv')"))
    chunks_df = concat_lines(df.repartition(5), ["path"], numbered_line(), line_no="id")
    stats_df = write_chunks(chunks_df, work.uri)
    assert (
        stats_df.mapInArrow(fail_first_attempt, stats_df.schema)
        .agg(F.sum("n_rows"))
        .first()[0]
        == 3000
    )
    assert {
        name: list(map(int, text.split())) for name, text in read_files(work).items()
    } == {f"{n}.csv": list(range(n * 1000, n * 1000 + 1000)) for n in range(3)}


def test_write_chunks_rejects_path_traversal(spark, work):
    df = spark.range(1).withColumn("path", F.lit("../outside.csv"))
    with pytest.raises(PythonException, match="does not name a file inside"):
        write_chunks(
            concat_lines(df, ["path"], numbered_line()), (work / "target").uri
        ).count()
    assert read_files(work) == {}


def test_keys_map_to_unique_safe_folder_names(spark):
    keys_df = spark.createDataFrame(
        [(key,) for key in (*EDGE_CASE_KEYS, "a_b", "P\n")], "key string"
    )
    names = [
        name for (name,) in keys_df.select(to_safe_folder_name(F.col("key"))).collect()
    ]
    assert len(set(names)) == len(names)
    for name in names:
        assert name[0].isalnum() and name.isascii() and name.isprintable()
        assert len(name) < 128 and not set(name) & set("/ =%*")


def test_batch_files_preserve_row_order_across_tasks_and_arrow_batches(
    spark, monkeypatch, tmp_path, work
):
    monkeypatch.setattr(skew, "GROUP_LIMIT", 10)
    # Use sparse row numbers so that each batch spans several blocks.
    readings = [(n * 20_000, START_MS - n, "P", float(n), None, 0.1) for n in range(95)]
    data_dir = write_table(tmp_path, "accel_readings", readings[::-1])
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with required_settings(spark, small_batch_conf):
        replays.replay_files_with_tail(spark, data_dir, work.path, batch_size=40)

    lines = [f"{START_MS - n},P,{n}.0,,0.1\n".encode() for n in range(95)]
    assert read_files(work / "streams") == {
        f"P/stream/{n + 1}.csv": b"".join(lines[40 * n : 40 * n + 40]) for n in range(3)
    }


def test_ingestion_prints_summary_of_loaded_data(spark, tmp_path, work, capsys):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    (raw_dir / "a.csv").write_text(
        f"row_no,time,pid,x,y,z\n2,{START_MS}, p ,0.1,NaN,-1e-7\n"
    )
    (raw_dir / "b.csv").write_text("row_no,time,pid,x,y,z\r\n1,,,1,2,3\r\n")
    loaded_df = inspection.intake_raw_csv(spark, str(raw_dir), work.path)

    expected = [(2, at(0), " p ", 0.1, None, -1e-7), (1, None, None, 1.0, 2.0, 3.0)]
    assert row_multiset(loaded_df) == Counter(expected)
    stdout = capsys.readouterr().out
    assert all(
        heading in stdout for heading in ("n_present", "|row_no|time", "appearance_no")
    )


def test_ingestion_resolves_columns_by_name_and_lists_all_pids(spark, tmp_path, capsys):
    (tmp_path / "a.csv").write_text("\ufeffrow_no,time,pid,x,y,z\n-1,,first,1,2,3\n")
    lines = "".join(f'3,"a, b",P{n},2,{n},1,{START_MS}\n' for n in range(70))
    (tmp_path / "b c.csv").write_text(f'\nz,note,"pid",y,row_no,x,time\n{lines}')
    (tmp_path / "empty.csv").touch()

    loaded_df = inspection.intake_raw_csv(spark, str(tmp_path))
    expected = [(-1, None, "first"), *((n, at(0), f"P{n}") for n in range(70))]
    assert row_multiset(loaded_df) == Counter((*row, 1.0, 2.0, 3.0) for row in expected)
    stdout = capsys.readouterr().out
    assert "71 distinct pids" in stdout and all(
        repr(pid) in stdout for *_, pid in expected
    )


def test_file_with_missing_columns_is_quarantined_while_valid_files_load(
    spark, tmp_path, work
):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    (raw_dir / "a.csv").write_text(f"x,y,z,pid,time,row_no\n1,2,3,P,{START_MS},1\n")
    (raw_dir / "b.csv").write_text("row_no,time,PID,x,y\n2,,Q,4,5\n")
    assert sorted(
        inspection.load_raw_exports(spark, str(raw_dir), work.path).collect()
    ) == [
        (1, "loaded", at(0), "P", 1.0, 2.0, 3.0),
        (2, "quarantined", None, None, 4.0, 5.0, None),
    ]
    (quarantined_row,) = spark.read.parquet(
        (work / "quarantine.parquet").path
    ).collect()
    assert quarantined_row.file_path.endswith("/b.csv") and quarantined_row.lacking == [
        "pid",
        "z",
    ]


def test_ingestion_fails_if_any_header_is_missing_a_column(spark, tmp_path, work):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    (raw_dir / "a.csv").write_text("row_no,time,pid,x,y,z\n1,0,P,1,1,1\n")
    (raw_dir / "b.csv").write_text("row_no,time,pid,x,y\n2,0,P,1,1\n")
    with pytest.raises(Exception, match="CSV header"):
        inspection.intake_raw_csv(spark, str(raw_dir), work.path)
    assert work.names() == []


def test_files_without_row_numbers_are_replayed_in_file_order(spark, tmp_path, work):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    lines = [f"{START_MS - n},P,0.0,0.0,1.0\n" for n in range(400)]
    for name, file_lines in (("b.csv", lines[30:]), ("a.csv", lines[:30])):
        (raw_dir / name).write_text("time,pid,x,y,z\n" + "".join(file_lines))
    with required_settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        inspection.intake_raw_csv(spark, str(raw_dir), work.path, number_rows=True)

    replays.replay_files_with_tail(spark, work.path, (work / "replay").path)
    assert read_files(work / "replay" / "streams") == {
        "P/stream/1.csv": "".join(lines).encode()
    }
