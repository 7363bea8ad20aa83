"""Transformations for the vehicle dimension and its change requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatch.functions import is_true
from haulwatch.functions.plates import is_valid_plate, generate_plate
from haulwatch.operators.alerts import enrich
from haulwatch.operators.keyed import (
    require_unique_key,
    earliest,
    get_latest_per_key,
    require_key,
)
from haulwatch.operators.lookup import lookup_join
from haulwatch.operators.series import Series
from haulwatch.operators.time_joins import as_of_join
from haulwatch.schemas import ATTRIBUTES
from haulwatch.sinks.scratch import stage

REQUEST_ORDER = ("requested_at", "request_id")
SEED_BRANDS = 5
SEED_DRIVERS = 100
MIN_INSTANT = -(2**63)


def complete_requests(requests: DataFrame) -> DataFrame:
    """Return the requests whose ``vehicle_id`` and attributes are all non-null."""
    return requests.dropna(subset=["vehicle_id", *ATTRIBUTES])


def incomplete_requests(requests: DataFrame) -> DataFrame:
    """Return the distinct requests that have a null ``vehicle_id`` or attribute."""
    return requests.where(require_unique_key(["vehicle_id", *ATTRIBUTES])).distinct()


def get_earliest_requests(requests: DataFrame) -> DataFrame:
    """Return the earliest complete request for each vehicle."""
    return earliest(complete_requests(requests), ["vehicle_id"], REQUEST_ORDER)


def require_valid(dimension: DataFrame) -> None:
    """Raise ``ConstraintError`` on a duplicate ``vehicle_id`` or a null key or attribute."""
    require_key(dimension, "vehicle_id", ATTRIBUTES)


def build_seed_rows(vehicles: DataFrame) -> DataFrame:
    """Generate deterministic placeholder attributes from each non-negative ``vehicle_id``."""

    def build_label(prefix: str, cardinality: int) -> Column:
        return F.concat(
            F.lit(f"{prefix} "), (F.col("vehicle_id") % cardinality + 1).cast("string")
        )

    return vehicles.select(
        "vehicle_id",
        build_label("Brand", SEED_BRANDS).alias("vehicle_brand"),
        build_label("Driver", SEED_DRIVERS).alias("driver_name"),
        generate_plate("vehicle_id").alias("license_plate"),
    )


def insert_if_absent(target: DataFrame, source: DataFrame) -> DataFrame:
    """Append the ``source`` rows (one per vehicle) whose vehicle is not already in ``target``."""
    return target.unionByName(
        source.join(target, "vehicle_id", "anti").select(*target.columns)
    )


def upsert_latest(target: DataFrame, requests: DataFrame) -> DataFrame:
    """Upsert each vehicle's latest complete request and record the resulting ``action``.

    Each row keeps the ``requested_at`` and ``request_id`` of the request that set it, or null if
    there was none. A late-arriving older request therefore never overwrites a newer one, even in
    a later run.
    """
    record = F.struct(*REQUEST_ORDER, F.struct(*ATTRIBUTES).alias("attributes"))
    latest_requests = get_latest_per_key(
        complete_requests(requests), ["vehicle_id"], REQUEST_ORDER
    )
    target = target.unionByName(latest_requests.limit(0), allowMissingColumns=True)
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(F.col("row.attributes") != F.col("old.attributes"), "updated")
        .otherwise("unchanged")
    )
    order_cols = (f"row.{name}" for name in REQUEST_ORDER)
    return (
        target.select("vehicle_id", record.alias("old"))
        .join(
            latest_requests.select("vehicle_id", record.alias("new")),
            "vehicle_id",
            "full",
        )
        .withColumn("row", F.greatest("old", "new"))
        .select("vehicle_id", "row.attributes.*", action.alias("action"), *order_cols)
    )


def find_violations(requests: DataFrame, dimension: DataFrame) -> DataFrame:
    """Validate the requests and return one row per request and violated ``rule``."""
    requests = requests.dropDuplicates(["request_id"])
    all_keys = requests.select("vehicle_id", F.lit(False).alias("stored")).unionByName(
        dimension.select("vehicle_id", F.lit(True).alias("stored"))
    )
    key_flags = all_keys.groupBy("vehicle_id").agg(
        F.bool_or("stored").alias("key_exists"),
        (F.count_if(~F.col("stored")) > 1).alias("key_repeated"),
    )
    rules = {
        **{f"null_{name}": F.isnull(name) for name in ("vehicle_id", *ATTRIBUTES)},
        "key_exists": F.col("key_exists"),
        "key_repeated": F.col("key_repeated"),
        "bad_plate": ~is_valid_plate("license_plate"),
    }
    violations = F.array_compact(
        F.array(*(F.when(failed, rule) for rule, failed in rules.items()))
    )
    return lookup_join(requests, stage(key_flags), "vehicle_id", ["request_id"]).select(
        "request_id", F.explode(violations).alias("rule"), "vehicle_id"
    )


def find_spelling_variants(dimension: DataFrame) -> DataFrame:
    """Pair each variant ``spelling`` of a brand or driver name with its ``usual_spelling``.

    Spellings refer to the same name if they differ only in case, whitespace or Unicode
    normalisation form. The usual spelling is the most frequent one.
    """
    normalised = F.trim(F.regexp_replace("spelling", r"[\s\p{Z}]+", " "))
    spellings = (
        dimension.unpivot([], ["vehicle_brand", "driver_name"], "attribute", "spelling")
        .groupBy("attribute", "spelling")
        .agg(F.count("*").alias("vehicles"))
        .withColumn("name", F.collate(normalised, "UNICODE_CI"))
    )
    canonical_spellings = spellings.groupBy("attribute", "name").agg(
        F.min_by("spelling", F.struct(-F.col("vehicles"), "spelling")).alias(
            "usual_spelling"
        ),
        F.max("vehicles").alias("usual_vehicles"),
    )
    return (
        spellings.join(canonical_spellings, ["attribute", "name"])
        .where(F.col("spelling") != F.col("usual_spelling"))
        .drop("name")
    )


def build_version_history(dimension: DataFrame, requests: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each vehicle's attributes, with validity intervals."""
    effective = get_latest_per_key(
        complete_requests(requests), ["vehicle_id", "requested_at"], ["request_id"]
    )
    states = dimension.unionByName(effective, allowMissingColumns=True).select(
        "vehicle_id",
        F.struct(*ATTRIBUTES).alias("state"),
        F.col("requested_at").alias("valid_from"),
        F.coalesce(F.unix_micros("requested_at"), F.lit(MIN_INSTANT)).alias("since"),
    )
    changes = (
        Series.of(stage(states), ["vehicle_id"], ["since"])
        .lag(previous="state")
        .where(~is_true(F.col("state") == F.col("previous")))
        .running(version_no=(F.sum, F.lit(1)))
        .lead(valid_to="valid_from")
    )
    return changes.rows.select(
        "vehicle_id",
        F.col("version_no").cast("int"),
        "state.*",
        "valid_from",
        "valid_to",
    )


def enrich_as_of(
    df: DataFrame, as_of_time: Column, dimension: DataFrame, requests: DataFrame
) -> DataFrame:
    """Add the vehicle attributes in effect at ``as_of_time``, and their ``request_id``."""
    joined = as_of_join(
        df,
        complete_requests(requests).distinct(),
        ["vehicle_id"],
        [F.struct(*ATTRIBUTES).alias("_requested"), "request_id"],
        probe_time=(F.unix_micros(as_of_time), "log_seq"),
        event_time=(F.unix_micros("requested_at"), "request_id"),
    )
    attributes = (
        F.coalesce(F.col("_requested")[name], name).alias(name) for name in ATTRIBUTES
    )
    return enrich(joined, dimension).select(*df.columns, *attributes, "request_id")
