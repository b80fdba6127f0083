"""Tests for publishing and listing the merged files of many groups."""

from pyspark.sql import functions as F

from swayline.folders import Folder
from swayline.sinks.exports import merge_magnitudes
from tests.helpers import read_files


def test_hadoop_request_count_is_independent_of_group_count(spark, monkeypatch, work):
    requests = []

    def make_spy(method):
        def wrapper(*args):
            result = method(*args)
            requests.extend(result if isinstance(result, list) else [result])
            return result

        return wrapper

    for name in ("create", "glob", "move_to", "names", "replace", "touch"):
        monkeypatch.setattr(Folder, name, make_spy(getattr(Folder, name)))

    def count_requests(group_count):
        requests.clear()
        keys_df = spark.range(group_count)
        output_dir = work / str(group_count)
        columns = {"time": F.lit(None), "pid": F.lit("P"), "mag": F.col("id")}
        magnitudes_df = keys_df.filter("id % 2 = 0").withColumns(columns)
        for _ in range(2):
            assert (
                merge_magnitudes(magnitudes_df, keys_df, output_dir).count()
                == group_count / 2
            )
        assert read_files(output_dir) == {
            f"{n}/merged.csv": b"" if n % 2 else f",P,{n}\n".encode()
            for n in range(group_count)
        }
        return len(requests)

    assert count_requests(40) == count_requests(4)
