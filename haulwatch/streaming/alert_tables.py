"""Incrementally maintain the alert history and current alerts to match a full batch run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwatch import schemas
from haulwatch.functions import is_true
from haulwatch.functions.clock import HOUR_MS
from haulwatch.operators import alerts
from haulwatch.operators.keyed import filter_by_vehicles
from haulwatch.operators.speed import compute_moves
from haulwatch.run import Run
from haulwatch.sinks.scratch import stage
from haulwatch.sinks.tables import KeyedTable
from haulwatch.streaming.history import FeedHistory, stored_near

ALERT_KEY = ["vehicle_id", "log_seq", "alert_type", "ts"]


class AlertTables:
    """Detects alerts in each micro-batch and corrects earlier alerts invalidated by late data.

    A late position fix becomes the predecessor of the next fix in event time, so it can create,
    update or retract that fix's speed alert.
    """

    def __init__(self, run: Run):
        self._limits = run.settings.limits
        self._fixes = FeedHistory(run.folder, "fixes", schemas.FIX_SCHEMA)
        self.history = KeyedTable(
            run.folder / "alert_history", schemas.ALERT_SCHEMA, ALERT_KEY, by_time=True
        )
        self.current = KeyedTable(
            run.folder / "current_alerts", schemas.ALERT_SCHEMA, ["vehicle_id"]
        )

    def detect(self, fixes: DataFrame, readings: DataFrame, batch_id: int) -> DataFrame:
        """Upsert the batch's alerts and retractions into the history and return the changes."""
        is_speeding = is_true(alerts.is_speeding(self._limits))
        affected_moves = (
            compute_moves(self._fixes.add(fixes, batch_id), follows_fresh="fresh")
            .rows.where(F.col("fresh") | F.col("follows_fresh"))
            .where(is_speeding | F.col("stored"))
        )
        speed_df = alerts.as_speed_alerts(affected_moves).select(
            *alerts.ALERT_COLUMNS, (~is_speeding).alias("deleted")
        )
        sensor_df = alerts.sensor_alerts(readings, self._limits).withColumn(
            "deleted", F.lit(False)
        )
        return self.history.upsert(speed_df.unionByName(sensor_df), batch_id)

    def promote(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Apply history changes to the current alerts table and return the resulting changes.

        The history is read only for vehicles whose current alert is among the changes. The hour
        before that alert is scanned first, then the full history if that hour has no other alert.
        """
        upserts = changes.where(~F.col("deleted")).drop("deleted")
        if not self.current.parts(batch_id):
            return self.current.upsert(alerts.current_alerts(upserts), batch_id)
        existing_df = stage(filter_by_vehicles(self.current.read(batch_id), changes))
        candidates = existing_df.join(changes, ALERT_KEY, "anti").unionByName(upserts)
        revised_df = existing_df.join(changes, ALERT_KEY, "semi")
        if not revised_df.isEmpty():
            recent_history = stored_near(
                self.history, revised_df, (-HOUR_MS, 0), batch_id + 1
            )
            candidates = candidates.unionByName(recent_history)
            revised_df = revised_df.join(recent_history, "vehicle_id", "anti")
            if not revised_df.isEmpty():
                full_history = filter_by_vehicles(
                    self.history.read(batch_id + 1), revised_df
                )
                candidates = candidates.unionByName(full_history)
        return self.current.replace(
            existing_df, alerts.current_alerts(candidates), batch_id
        )
