"""Tests for writing a single merged file from many parallel tasks."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from swayline.folders import Folder
from swayline.sinks import mounted_files
from swayline.sinks.merged_files import merge_groups
from tests.helpers import read_files


def merge_numbers(df, output_dir, expected_keys_df=None):
    merge_groups(
        df, "key", F.col("id").cast("string"), output_dir, "csv", expected_keys_df
    )
    return {
        name: sorted(map(int, text.splitlines()))
        for name, text in read_files(output_dir).items()
    }


@pytest.mark.parametrize("key_is_known", [True, False])
def test_large_file_write_is_split_across_tasks(
    spark, monkeypatch, tmp_path, work, key_is_known
):
    write_parts = mounted_files._write_parts
    size_log_path = tmp_path / "sizes"

    def spy_write_parts(batches, draft):
        for parts in write_parts(batches, draft):
            with size_log_path.open("a") as log:
                log.write(f"{sum(parts['size'].to_pylist())}\n")
            yield parts

    monkeypatch.setattr(mounted_files, "_write_parts", spy_write_parts)
    monkeypatch.setattr(mounted_files, "TASK_BYTES", 20_000)
    df = spark.range(80_000, numPartitions=8).withColumn("key", F.lit("all"))
    expected_keys_df = df.select("key").limit(1) if key_is_known else None
    assert merge_numbers(df, work, expected_keys_df) == {
        "all/merged.csv": [*range(80_000)]
    }
    write_sizes = list(map(int, size_log_path.read_text().split()))
    assert max(write_sizes) < sum(write_sizes) / 4


def test_task_retries_do_not_drop_or_duplicate_lines(spark, monkeypatch, work):
    write_parts = mounted_files._write_parts
    copy_part = mounted_files._copy_part

    def fail_first_attempt(result):
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this attempt is lost")
        return result

    monkeypatch.setattr(
        mounted_files,
        "_write_parts",
        lambda *args: fail_first_attempt([*write_parts(*args)]),
    )
    monkeypatch.setattr(
        mounted_files, "_copy_part", lambda *args: fail_first_attempt(copy_part(*args))
    )
    df = spark.range(3000, numPartitions=3).withColumn("key", F.lit("all"))
    merged_files = merge_numbers(df, work, df.select("key").limit(1))
    assert merged_files == {"all/merged.csv": [*range(3000)]}


def test_overwriting_hadoop_written_file_leaves_no_stale_checksum(
    spark, monkeypatch, work
):
    df = spark.range(20).withColumn("key", F.lit("all"))
    unmounted_dir = Folder(spark, work.path)
    monkeypatch.setattr(unmounted_dir, "mounted_path", None)
    assert merge_numbers(df.filter("id > 9"), unmounted_dir) == {
        "all/merged.csv": [*range(10, 20)]
    }
    assert merge_numbers(df, work) == {"all/merged.csv": [*range(20)]}
    assert len(spark.read.text((work / "all").path).collect()) == 20
