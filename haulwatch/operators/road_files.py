"""Parse and merge road files: JSON objects that map road names to arrays of {km, lat, lon}."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatch.functions import is_true
from haulwatch.functions import strict_json as json

# Fields are read as variants to distinguish quoted numbers from JSON numbers.
BODY_SCHEMA = "map<string, array<struct<km: variant, lat: variant, lon: variant>>>"
DENSE_RANGE_KM = 200


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file into ``roads`` with points sorted by km, or set ``problem`` if it is invalid.

    Points with missing coordinates are dropped, and a missing km defaults to 0.
    """

    def is_valid_point(point: Column) -> Column:
        km_valid, lat_valid, lon_valid = (
            json.is_missing(value) | json.as_number(value).isNotNull()
            for value in (point.km, point.lat, point.lon)
        )
        return point.isNotNull() & km_valid & lat_valid & lon_valid

    def cast_point(point: Column, position: Column) -> Column:
        return F.struct(
            F.coalesce(point.km.cast("double"), F.lit(0.0)).alias("km"),
            position.alias("position"),
            point.lat.cast("double").alias("lat"),
            point.lon.cast("double").alias("lon"),
        )

    def parse_road(entry: Column) -> Column:
        points_with_coords = F.filter(
            F.transform(entry.value, cast_point),
            lambda p: p.lat.isNotNull() & p.lon.isNotNull(),
        )
        return F.struct(
            entry.key.alias("road"), F.sort_array(points_with_coords).alias("points")
        )

    matches_schema = F.forall(
        "entries", lambda entry: F.forall(entry.value, is_valid_point)
    )
    error_reason = (
        F.when(F.isnull("body"), "no_body")
        .when(F.isnull("document"), "not_object")
        .when(~is_true(matches_schema), "wrong_shape")
    )
    return (
        json.parse_json_object(files, "body", "document")
        .withColumn(
            "entries", F.map_entries(F.try_variant_get("document", "$", BODY_SCHEMA))
        )
        .withColumn("problem", error_reason)
        .withColumn(
            "roads", F.when(F.isnull("problem"), F.transform("entries", parse_road))
        )
        .select("file_id", "survey", "problem", "roads")
    )


def unreadable(parsed: DataFrame) -> DataFrame:
    """Return the files that failed to parse, with the reason in ``problem``."""
    return parsed.where(F.isnotnull("problem")).drop("roads")


def explode_roads(parsed: DataFrame) -> DataFrame:
    """Return one row per file and ``road``, with its ``points``."""
    return parsed.select("file_id", "survey", F.inline("roads"))


def merge_surveys(roads: DataFrame) -> DataFrame:
    """Merge each road's latest dense points up to 200 km with its latest coarse points past them."""

    def latest_for_survey(survey: str, value: Column) -> Column:
        return F.max_by(value, F.when(F.col("survey") == survey, F.col("file_id")))

    def add_source_fields(point: Column) -> Column:
        return point.withField("survey", F.col("survey")).withField(
            "file_id", F.col("file_id")
        )

    in_dense_range = F.filter("points", lambda point: point.km <= DENSE_RANGE_KM)
    beyond_dense = F.filter(
        "coarse", lambda point: ~is_true(point.km <= F.col("dense_end"))
    )
    return (
        roads.where(F.size("points") > 0)
        .withColumn("points", F.transform("points", add_source_fields))
        .groupBy("road")
        .agg(
            latest_for_survey("dense", in_dense_range).alias("dense"),
            latest_for_survey("dense", F.array_max(in_dense_range.km)).alias(
                "dense_end"
            ),
            latest_for_survey("coarse", F.col("points")).alias("coarse"),
        )
        .select(
            "road",
            F.flatten(F.array_compact(F.array("dense", beyond_dense))).alias("points"),
        )
    )


def explode_points(roads: DataFrame) -> DataFrame:
    """Explode ``points`` into one row per point, with a 1-based ``point_no``."""
    other_columns = [name for name in roads.columns if name != "points"]
    return (
        roads.select(*other_columns, F.posexplode("points").alias("index", "point"))
        .select(*other_columns, (F.col("index") + 1).alias("point_no"), "point.*")
        .drop("position")
    )
