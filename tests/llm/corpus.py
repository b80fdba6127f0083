"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swayline.folders import materialize

# Column names that collide with the ones the operators use internally.
CONFLICTING_COLUMNS = """
    row_key doc kept score spans n_words size hash root left seed count copies stratum row block
    leaks page sha1 quality a.b
""".split()


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    source: str | None = "web"
    lang: str | None = "en"


def prose(seed: object, n_words: int, alphabet: str = "aeioubdklmnrst") -> str:
    """Generate sentences of random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    ]
    for start in range(0, n_words, 9):
        words[start] = words[start].capitalize()
        words[min(start + 8, n_words - 1)] += "."
    return " ".join(words)


def replace_words(text: str, positions: Iterable[int], suffix: object = "") -> str:
    words = split_words(text)
    for pos in positions:
        words[pos] = f"edit{pos}x{suffix}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_edge_case_docs() -> list[Doc]:
    """Return docs with nulls in each column, empty and very long texts, and duplicate rows and IDs."""
    duplicate_text = prose("twice", 70)
    return [
        Doc(-1, None),
        Doc(-2, ""),
        Doc(-3, " \t\r\n\v\f "),
        Doc(-4, "one"),
        Doc(-5, "ONE", None, None),
        Doc(-6, "Éa\u00a0b \x1c \U0001f600 \x00 \u212a \u0130 中文", "\U0001f600"),
        Doc(-7, "same " * 300, "\uff5e"),
        Doc(-(2**63), "same " * 120, ""),
        Doc(2**63 - 1, prose("long", 30_000)),
        Doc(-8, "x" * 200_000),
        Doc(-9, duplicate_text),
        Doc(-9, duplicate_text),
        Doc(-9, prose("other", 70)),
        Doc(None, duplicate_text),
        Doc(None, None, None, None),
    ]


def documents(spark: SparkSession, docs: Sequence[Doc], parts: int = 3) -> DataFrame:
    """Build a materialized DataFrame with the standard columns plus `CONFLICTING_COLUMNS`."""
    schema = pa.schema(dict(zip(Doc._fields, [pa.int64(), *[pa.string()] * 3])))
    df = spark.createDataFrame(
        pa.Table.from_pylist([doc._asdict() for doc in docs], schema)
    )
    extra_cols = (F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    n_chars = F.length("text").cast("long").alias("n_chars")
    return materialize(df.select("*", n_chars, *extra_cols).repartition(parts))


def assert_columns_preserved(output_df: DataFrame, input_df: DataFrame) -> None:
    assert output_df.dtypes[: len(input_df.dtypes)] == input_df.dtypes
    assert all(
        row[name] == name
        for row in output_df.drop("text").collect()
        for name in CONFLICTING_COLUMNS
    )
