"""Label windows and readings from diary entries, using an interval index to avoid a range join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swayline.functions.clock import floor_div
from swayline.operators.lookup import LookupTable
from swayline.operators.magnitudes import WINDOW_MS

# A tile at level n is an aligned interval of 16**n time units.
_LEVEL_BITS = 4
_FANOUT = 1 << _LEVEL_BITS
_WINDOW_KEYS = ["pid", "window_no"]


class DiaryIndex:
    """Hierarchical interval index of diary entries by the ``unit_ms`` units they fully cover.

    Each entry is decomposed into a few aligned tiles, coarse in the middle and fine at the ends,
    and each tile stores an aggregate of its entries. A lookup reads the one tile per level that
    contains the unit, so heavily overlapping or very long entries do not cause a row explosion.
    """

    def __init__(self, entries: DataFrame, unit_ms: int):
        self.entries = entries.dropna(subset=["pid", "start_ms", "end_ms", "activity"])
        start, end = F.col("start_ms"), F.col("end_ms")
        first_unit = floor_div(start, unit_ms) + (start % unit_ms != 0).cast("bigint")
        intervals = self.entries.withColumns(
            {"first": first_unit, "stop": floor_div(end, unit_ms)}
        )
        intervals = intervals.filter("first < stop")
        max_length = intervals.agg(
            F.max(F.col("stop").cast("decimal(20)") - F.col("first"))
        ).first()[0]
        level_shifts = range(0, int(max_length or 1).bit_length(), _LEVEL_BITS)
        self._shifts = F.explode(F.lit(list(level_shifts)))

        first_tile = F.expr(
            "(first >> shift) + IF(first = first >> shift << shift, 0, 1)"
        )
        last_tile = F.expr("(stop >> shift) - 1")
        boundary_tiles = F.array_union(
            F.sequence(
                first_tile,
                F.least(F.try_add(first_tile, F.lit(_FANOUT - 1)), last_tile),
            ),
            F.sequence(
                F.greatest(F.try_subtract(last_tile, F.lit(_FANOUT - 1)), first_tile),
                last_tile,
            ),
        )
        tile_keys = ["pid", "shift", "tile"]
        self._tiles = LookupTable(
            intervals.withColumn("shift", self._shifts)
            .withColumn(
                "tile", F.explode(F.when(first_tile <= last_tile, boundary_tiles))
            )
            .groupBy(*tile_keys)
            .agg(
                F.min(F.struct("label_id", "activity")).alias("entry"),
                F.min("activity").alias("least"),
                F.max("activity").alias("greatest"),
            ),
            tile_keys,
        )

    def covering(self, units: DataFrame, unit_col: str) -> DataFrame:
        """Return the lowest label_id and its activity for each covered pid and ``unit_col``.

        ``disputed`` is true if the covering entries have conflicting activities.
        """
        unit_levels = units.select("pid", unit_col, self._shifts.alias("shift"))
        matches = self._tiles.join(
            unit_levels.withColumn("tile", F.expr(f"{unit_col} >> shift"))
        )
        is_disputed = (F.min("least") != F.max("greatest")).alias("disputed")
        labels = matches.groupBy("pid", unit_col).agg(
            F.min("entry").alias("entry"), is_disputed
        )
        return labels.select("pid", unit_col, "entry.*", "disputed")


def label_windows(windows: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``label``: the activity of the lowest label_id that covers the whole window, or null."""
    labels = DiaryIndex(entries, WINDOW_MS).covering(windows, "window_no")
    return windows.join(
        labels.select(*_WINDOW_KEYS, F.col("activity").alias("label")),
        _WINDOW_KEYS,
        "left",
    )


def tag_readings(valid_readings: DataFrame, diary: DiaryIndex) -> DataFrame:
    """Add label_id, activity and disputed as of each reading's time. ``diary`` must use 1 ms units.

    Within a window, the label changes only where an entry starts or ends. Only those boundaries
    and the window starts are looked up; each reading takes the latest state at or before its time.
    """
    windows = LookupTable(valid_readings.select(*_WINDOW_KEYS).distinct(), _WINDOW_KEYS)
    boundaries = diary.entries.select(
        "pid", F.explode(F.array("start_ms", "end_ms")).alias("since")
    )
    boundaries = windows.join(
        boundaries.withColumn("window_no", floor_div(F.col("since"), WINDOW_MS))
    )
    window_starts = windows.table.withColumn("since", F.col("window_no") * WINDOW_MS)
    change_points = window_starts.unionByName(boundaries).distinct()

    states = change_points.join(
        diary.covering(change_points, "since"), ["pid", "since"], "left"
    )
    state = F.struct("since", "label_id", "activity", "disputed")
    by_window = states.fillna({"disputed": False}).groupBy(*_WINDOW_KEYS)
    timelines = LookupTable(
        by_window.agg(F.collect_list(state).alias("states")), _WINDOW_KEYS
    )
    current_state = F.array_max(
        F.filter("states", lambda s: s.since <= F.col("time_ms"))
    )
    tagged = timelines.join(valid_readings).withColumn("state", current_state)
    return tagged.select(
        *valid_readings.columns, "state.label_id", "state.activity", "state.disputed"
    )
