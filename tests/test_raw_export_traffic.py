"""Tests that raw export ingestion avoids redundant scans and routes rows to the correct table."""

import gzip
from collections import Counter

import pytest

from swayline.plans import inspection
from swayline.sources import raw_csv
from tests.helpers import row_multiset

# Synthetic data: duplicate, incomplete and malformed lines, in files with edge-case names.
LINES = '1,,P,1,2,3\n1,,P,1,2,3\n,,,,,\n2,soon," a,b ",NaN,,3\n'
SOUND = f"row_no,time,pid,x,y,z\n{LINES}"
FAULTY = f"row_no,time,pid,x,y,Z\n{LINES}"
ROWS = [(1, None, "P", 1.0, 2.0, 3.0)] * 2 + [
    (None,) * 6,
    (2, None, " a,b ", None, None, 3.0),
]
NAMES = ("plain", "a b", "a%20b", "a+b#1", "été")
EXPECTED = Counter(
    row
    for row_no, *values, z in ROWS * (len(NAMES) + 1)
    for row in ((row_no, "loaded", *values, z), (row_no, "quarantined", *values, None))
)


@pytest.fixture
def exports(tmp_path) -> str:
    raw_dir = tmp_path / "raw exports"
    raw_dir.mkdir()
    for kind, text in {"sound": SOUND, "faulty": FAULTY}.items():
        for name in NAMES:
            (raw_dir / f"{name}.{kind}.csv").write_text(text)
        (raw_dir / f"{kind}.csv.gz").write_bytes(gzip.compress(text.encode()))
        (raw_dir / f"no rows.{kind}.csv").write_text(text.removesuffix(LINES))
    (raw_dir / "empty.csv").touch()
    return str(raw_dir)


def test_only_rows_from_invalid_files_are_materialized(spark, monkeypatch, exports):
    materialized_dfs = []
    materialize = inspection.materialize

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(inspection, "materialize", spy_materialize)
    assert row_multiset(inspection.load_raw_exports(spark, exports)) == EXPECTED
    assert [df.count() for df in materialized_dfs] == [EXPECTED.total() // 2]


def test_each_file_is_scanned_for_only_one_table(spark, exports):
    source = raw_csv.RawExports(spark, exports)
    for condition in (source.may_be_faulty(), ~source.may_be_faulty()):
        scan = (
            source.read()
            .filter(condition)
            ._jdf.queryExecution()
            .sparkPlan()
            .collectLeaves()
        )
        assert scan.head().selectedPartitions().totalNumberOfFiles() == len(NAMES) + 2


@pytest.mark.parametrize("named_files", [2, 100])
def test_output_tables_have_expected_rows_and_columns(
    spark, monkeypatch, exports, work, named_files
):
    monkeypatch.setattr(raw_csv, "_MAX_NAMED_FILES", named_files)
    result_df = inspection.load_raw_exports(
        spark, exports, work.path, quoted_line_breaks=True
    )
    assert row_multiset(result_df) == EXPECTED
    columns = ["row_no", "time_ms", "pid", "x", "y", "z"]
    assert {
        name: spark.read.parquet((work / name).path).columns for name in work.names()
    } == {
        "accel_readings.parquet": columns,
        "quarantine.parquet": [*columns, "file_path", "lacking"],
    }


def test_rows_are_numbered_in_file_order_across_both_tables(spark, tmp_path):
    for name, axes in {"a": "x,y,z", "b": "x,y", "c": "z,y,x"}.items():
        (tmp_path / f"{name}.csv").write_text(f"pid,time,{axes}\n{name}1\n{name}2\n")
    rows = sorted(
        inspection.load_raw_exports(spark, str(tmp_path), number_rows=True).collect()
    )
    assert [row.pid for row in rows] == ["a1", "a2", "b1", "b2", "c1", "c2"]
    assert [row.pid for row in rows if row.status == "quarantined"] == ["b1", "b2"]
