"""A live counter backed by Spark's rate source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swayline.functions.clock import from_instant


def stream_live_counter(spark: SparkSession, rows_per_second: int = 1) -> DataFrame:
    """Return an unbounded stream of ``ts`` (current UTC time) and ``tick_value`` (from 0)."""
    rate_df = spark.readStream.load(format="rate", rowsPerSecond=rows_per_second)
    return rate_df.select(
        from_instant("timestamp").alias("ts"), F.col("value").alias("tick_value")
    )


def seconds_processed(query: StreamingQuery) -> int:
    """Return how many seconds of the live counter a query has processed across all its runs.

    The rate source's offset is an integer number of seconds; other sources' offsets are objects.
    """
    progress = query.lastProgress
    offsets = (source.endOffset for source in progress.sources) if progress else ()
    return next((int(offset) for offset in offsets if offset.isdigit()), 0)
