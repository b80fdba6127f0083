"""Impact alerts that are revised when readings arrive late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swayline.folders import Folder, scratch_scope
from swayline.functions.clock import from_epoch_millis
from swayline.operators.lookup import LookupTable
from swayline.operators.magnitudes import get_valid_readings
from swayline.operators.throttle import (
    IMPACT_THRESHOLD_G,
    COOLDOWN_MS,
    deduplicate_impacts,
    throttle,
)
from swayline.sinks.tables import UpsertTable, AppendOnlyTable
from swayline.streaming.outputs import UpdateLogOutput

_ALERT_SCHEMA = "row_no bigint, pid string, time_ms bigint, mag double, n_suppressed bigint, stands boolean"
_ALERT_COLUMNS = ("row_no", "pid", "time_ms", "mag", "n_suppressed")


class ImpactAlerts(UpdateLogOutput):
    """Emits an alert when a magnitude reaches ``threshold_g``, once per person and cooldown period.

    A late impact can invalidate existing alerts. Each micro-batch therefore logs its impacts,
    recomputes each person's alerts from the earliest affected time, and upserts the changes: new
    alerts, updated counts and retractions (``stands`` is false).
    """

    def __init__(
        self,
        readings_df: DataFrame,
        folder: Folder,
        threshold_g: float = IMPACT_THRESHOLD_G,
        quiet_ms: int = COOLDOWN_MS,
    ):
        impacts_df = get_valid_readings(readings_df).filter(F.col("mag") >= threshold_g)
        impacts_df = impacts_df.select(
            "pid", "time_ms", "row_no", "mag", F.lit(1).alias("n")
        )
        alert_table = UpsertTable(
            folder / "alerts", StructType.fromDDL(_ALERT_SCHEMA), ["row_no"]
        )
        super().__init__(impacts_df, folder, alert_table)
        self.impacts = AppendOnlyTable(
            folder / "impacts", deduplicate_impacts(impacts_df).schema
        )
        self.quiet_ms = quiet_ms

    def read(self) -> DataFrame:
        """Return the alerts that have not been retracted."""
        time = from_epoch_millis("time_ms").alias("time")
        return self._standing().select("row_no", "pid", time, "mag", "n_suppressed")

    def _standing(self) -> DataFrame:
        return self.table.current().filter("stands")

    def _land(self, batch_df: DataFrame, batch_id: int) -> None:
        self.impacts.append_trigger(deduplicate_impacts(batch_df), batch_id)
        new_impacts_df = self.impacts.trigger(batch_id)
        with scratch_scope():
            if self.table.is_new():
                diff_df = throttle(new_impacts_df, self.quiet_ms).withColumn(
                    "stands", F.lit(True)
                )
            else:
                diff_df = self._revisions(new_impacts_df)
            super()._land(diff_df, batch_id)

    def _revisions(self, new_df: DataFrame) -> DataFrame:
        """Recompute the alerts affected by new impacts and return the changes.

        Alerts whose cooldown ended before the person's earliest new impact are unaffected.
        """
        time_ms = F.col("time_ms")
        since_ms = F.col("since_ms")
        affected_df = _earliest_time_lookup(new_df).join(self._standing())
        affected_df = affected_df.filter(time_ms > since_ms - self.quiet_ms)
        cutoffs = _earliest_time_lookup(
            new_df.unionByName(affected_df, allowMissingColumns=True)
        )
        recent_df = cutoffs.join(self.impacts.history()).filter(time_ms >= since_ms)
        return _diff_alerts(
            affected_df, throttle(deduplicate_impacts(recent_df), self.quiet_ms)
        )


def _earliest_time_lookup(df: DataFrame) -> LookupTable:
    return LookupTable(
        df.groupBy("pid").agg(F.min("time_ms").alias("since_ms")), ["pid"]
    )


def _diff_alerts(existing_df: DataFrame, recomputed_df: DataFrame) -> DataFrame:
    old_df = existing_df.select("row_no", F.struct(*_ALERT_COLUMNS).alias("old"))
    new_df = recomputed_df.select("row_no", F.struct(*_ALERT_COLUMNS).alias("new"))
    changed_df = old_df.join(new_df, "row_no", "full").filter(
        ~F.col("old").eqNullSafe(F.col("new"))
    )
    alert = F.coalesce("new", "old")
    is_active = F.col("new").isNotNull()
    return changed_df.withColumn("alert", alert).select(
        "alert.*", is_active.alias("stands")
    )
