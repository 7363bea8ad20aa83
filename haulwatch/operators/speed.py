"""Distance and speed between a vehicle's consecutive fixes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatch.functions import ColumnOrName, as_column
from haulwatch.functions.clock import HOUR_MS, MINUTE_MS, epoch_second
from haulwatch.functions.geo import haversine_km
from haulwatch.operators.series import Series

# A tracker that sends no fixes for longer than this is assumed to be switched off.
TRIP_GAP_MS = 10 * MINUTE_MS
# Upper bounds on truck speed and on the position error of a valid fix.
MAX_PLAUSIBLE_SPEED_KMH = 250
POSITION_ERROR_KM = 0.1
# Typical truck cruising speeds on the open road.
SLOW_KMH, USUAL_KMH, FAST_KMH = 75, 110, 145

SPEED_SCHEMA = (
    "log_seq bigint, vehicle_id bigint, latitude double, longitude double, prev_latitude double, "
    "prev_longitude double, ts bigint, prev_ts bigint, speed_kmh double"
)


def by_vehicle_time(df: DataFrame) -> Series:
    """Order each vehicle's rows by device time, breaking ties by arrival order."""
    return Series.of(df, ["vehicle_id"], ["ts", "log_seq"])


def speed_kmh(km: ColumnOrName, from_ts: ColumnOrName, to_ts: ColumnOrName) -> Column:
    """Speed with both times cut to whole seconds; null within one second."""
    return F.try_divide(km, epoch_second(to_ts) - epoch_second(from_ts)) * 3600


def is_plausible(km: ColumnOrName, elapsed_ms: ColumnOrName) -> Column:
    """Return whether a truck could cover ``km`` in ``elapsed_ms``; false implies a GPS glitch."""
    return as_column(km) <= POSITION_ERROR_KM + as_column(elapsed_ms) / (
        HOUR_MS / MAX_PLAUSIBLE_SPEED_KMH
    )


def is_valid_trip_move() -> Column:
    """Return whether a move is within a trip and has a plausible distance."""
    return (F.col("elapsed_ms") <= TRIP_GAP_MS) & is_plausible("km", "elapsed_ms")


def compute_moves(fixes: DataFrame, **extra_lag_columns: str) -> Series:
    """Compute each fix's distance, elapsed time and speed since the vehicle's previous fix.

    Adds ``prev_seq``, ``prev_ts``, ``prev_lat``, ``prev_lon``, ``km``, ``elapsed_ms`` and
    ``speed_kmh``, all null for a vehicle's first fix.
    """
    lag_columns = {
        "prev_seq": "log_seq",
        "prev_ts": "ts",
        "prev_lat": "lat",
        "prev_lon": "lon",
    }
    return (
        by_vehicle_time(fixes)
        .lag(**lag_columns, **extra_lag_columns)
        .assign(
            km=haversine_km("prev_lat", "prev_lon", "lat", "lon"),
            elapsed_ms=F.col("ts") - F.col("prev_ts"),
        )
        .assign(speed_kmh=speed_kmh("km", "prev_ts", "ts"))
    )


def moves_with_speed(fixes: DataFrame) -> Series:
    """Return the moves with a defined speed, i.e. whose fixes are in different seconds."""
    return compute_moves(fixes).where(epoch_second("ts") > epoch_second("prev_ts"))


def cruising_moves(fixes: DataFrame) -> DataFrame:
    """Return the moves at cruising speed, excluding stops, traffic jams and GPS glitches."""
    return compute_moves(fixes).rows.where(
        F.col("speed_kmh").between(SLOW_KMH, FAST_KMH)
    )


def reported_speed() -> Column:
    """Return the speed reported in speed tables, which is 0 for a vehicle's first fix."""
    return F.when(F.isnull("prev_ts"), 0.0).otherwise(F.col("speed_kmh"))


def build_speed_table(fixes: DataFrame) -> DataFrame:
    """Return one row per fix, with the previous fix and the speed between them."""
    return compute_moves(fixes).rows.select(*speed_columns())


def speed_columns() -> list[Column]:
    """Return the columns that project moves onto the speed table schema."""
    return [
        F.col("log_seq"),
        F.col("vehicle_id"),
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        F.col("prev_lat").alias("prev_latitude"),
        F.col("prev_lon").alias("prev_longitude"),
        F.col("ts"),
        F.col("prev_ts"),
        reported_speed().alias("speed_kmh"),
    ]
