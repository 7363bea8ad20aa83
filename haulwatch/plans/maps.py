"""Geospatial aggregations of fleet activity."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulwatch.catalog import job
from haulwatch.functions import floor_div
from haulwatch.functions.clock import MINUTE_MS, event_date
from haulwatch.functions.geo import map_tile
from haulwatch.operators.alerts import is_speeding
from haulwatch.operators.graph import connected_components
from haulwatch.operators.speed import compute_moves
from haulwatch.operators.tracks import trips
from haulwatch.run import Run
from haulwatch.settings import Settings
from haulwatch.sinks.scratch import stage
from haulwatch.sources.inputs import Inputs

ZOOM_LEVELS = (4, 8, 12)
# 2 ** 14 registers: about 8 KB per sketch at most, and a standard error of 0.8 percent.
SKETCH_BITS = 14
WEEK_DAYS = 7

CELLS_PER_DEGREE = 100
MIN_ZONE_VEHICLES = 2
# Cell ids are row-major. The stride exceeds 360 degrees, so adjacency never wraps between rows.
GRID_ROW_STRIDE = 1_000 * CELLS_PER_DEGREE
FORWARD_NEIGHBOUR_OFFSETS = [
    1,
    GRID_ROW_STRIDE - 1,
    GRID_ROW_STRIDE,
    GRID_ROW_STRIDE + 1,
]

REGIONS_PER_DEGREE = 2
# Shorter trips are treated as noise from a tracker being switched on at the depot.
MIN_TRIP_KM = 1


@job
def position_heatmap(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Aggregate positions per web map tile, at three zoom levels.

    Tiles nest, so fixes are counted once at the highest zoom and rolled up to the lower levels.

    Returns:
        One row per zoom and non-empty tile, with its fix count, distinct vehicle count and latest
        event timestamp.
    """
    max_zoom = max(ZOOM_LEVELS)
    x, y = map_tile("lat", "lon", max_zoom)
    tiles = (
        F.struct(
            F.lit(zoom).alias("zoom"),
            F.shiftright("x", max_zoom - zoom).alias("tile_x"),
            F.shiftright("y", max_zoom - zoom).alias("tile_y"),
        )
        for zoom in ZOOM_LEVELS
    )
    return (
        Inputs(spark, settings)
        .fixes()
        .groupBy(x.alias("x"), y.alias("y"), "vehicle_id")
        .agg(F.count("*").alias("fixes"), F.max("ts").alias("last_ts"))
        .select(F.inline(F.array(*tiles)), "vehicle_id", "fixes", "last_ts")
        .groupBy("zoom", "tile_x", "tile_y")
        .agg(
            F.sum("fixes").alias("fixes"),
            F.count_distinct("vehicle_id").alias("vehicles"),
            F.max("last_ts").alias("last_ts"),
        )
    )


@job
def active_vehicles_approx(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Estimate the distinct vehicles per one-degree cell, for each day and its trailing week.

    The daily HyperLogLog sketches are stored, so that they can be merged later for any other
    period or region without rescanning the fixes.

    Returns:
        One row per cell and date with a fix. The number of fixes is exact.
    """
    run = Run(spark, settings, "active_vehicles_approx")
    daily_sketches = (
        run.inputs.fixes()
        .groupBy(*_cell(per_degree=1), event_date("ts").alias("activity_date"))
        .agg(
            F.count("*").alias("fixes"),
            F.hll_sketch_agg("vehicle_id", SKETCH_BITS).alias("sketch"),
        )
    )
    cell_window = Window.partitionBy("cell_lat", "cell_lon").orderBy(
        F.unix_date("activity_date")
    )
    weekly_sketch = F.hll_union_agg("sketch").over(
        cell_window.rangeBetween(1 - WEEK_DAYS, 0)
    )
    return (
        run.snapshot("daily_sketches")
        .replace(daily_sketches)
        .withColumn("vehicles_day", F.hll_sketch_estimate("sketch"))
        .withColumn("vehicles_week", F.hll_sketch_estimate(weekly_sketch))
        .drop("sketch")
    )


@job
def speeding_zones(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Cluster adjacent grid cells with multiple speeding vehicles into zones.

    A zone is identified by its first cell, ordered by latitude and then longitude.

    Returns:
        One row per 0.01-degree hotspot cell, with its alert count, its zone and the number of
        cells in that zone.
    """
    inputs = Inputs(spark, settings)
    hotspots = stage(
        compute_moves(inputs.fixes())
        .rows.where(is_speeding(inputs.settings.limits))
        .groupBy(*_cell(CELLS_PER_DEGREE))
        .agg(
            F.count("*").alias("alerts"),
            F.count_distinct("vehicle_id").alias("vehicles"),
        )
        .where(F.col("vehicles") >= MIN_ZONE_VEHICLES)
        .withColumn(
            "node",
            F.col("cell_lat").cast("bigint") * GRID_ROW_STRIDE + F.col("cell_lon"),
        )
    )
    neighbours = F.array(
        *(F.col("node") + offset for offset in FORWARD_NEIGHBOUR_OFFSETS)
    )
    edges = hotspots.select(
        F.col("node").alias("a"), F.explode(neighbours).alias("b")
    ).join(hotspots.select(F.col("node").alias("b")), "b", "semi")
    zone_id = F.coalesce("component", "node")
    zone_lat = floor_div(zone_id + GRID_ROW_STRIDE // 2, GRID_ROW_STRIDE)
    return hotspots.join(connected_components(edges), "node", "left").select(
        "cell_lat",
        "cell_lon",
        "alerts",
        zone_lat.cast("int").alias("zone_lat"),
        (zone_id - zone_lat * GRID_ROW_STRIDE).cast("int").alias("zone_lon"),
        F.coalesce("size", F.lit(1)).alias("zone_cells"),
    )


@job
def trip_flows(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Count trips between each pair of half-degree regions, with their mean distance and duration.

    A region is identified by its south-west corner.

    Returns:
        One row per origin-destination pair of regions with a trip of at least one km.
    """

    def snap_to_grid(coordinate: str) -> Column:
        region_index = F.floor(F.col(coordinate) * REGIONS_PER_DEGREE)
        return (region_index / REGIONS_PER_DEGREE).alias(coordinate)

    return (
        trips(Inputs(spark, settings).fixes())
        .where(F.col("km") >= MIN_TRIP_KM)
        .groupBy(*map(snap_to_grid, ["start_lat", "start_lon", "end_lat", "end_lon"]))
        .agg(
            F.count("*").alias("trips"),
            F.count_distinct("vehicle_id").alias("vehicles"),
            F.avg("km").alias("mean_km"),
            F.avg((F.col("end_ts") - F.col("start_ts")) / MINUTE_MS).alias(
                "mean_minutes"
            ),
        )
    )


def _cell(per_degree: int) -> list[Column]:
    return [
        F.floor(F.col(name) * per_degree).cast("int").alias(f"cell_{name}")
        for name in ("lat", "lon")
    ]
