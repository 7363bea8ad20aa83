"""Early-warning model for engine overheating."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwatch.catalog import job
from haulwatch.functions import clamp, floor_div, is_true
from haulwatch.functions.clock import MINUTE_MS
from haulwatch.models.training import fit_and_save, is_held_out
from haulwatch.operators.alerts import is_overheating
from haulwatch.operators.feeds import in_range_readings
from haulwatch.operators.series import Series
from haulwatch.run import Run
from haulwatch.settings import AlertLimits, Settings
from haulwatch.sinks.scratch import stage

HORIZON_MS = 5 * MINUTE_MS
# Running averages are smoothed towards the current reading, weighted as this many earlier ones.
PRIOR_READINGS = 3
# Valid measurements are below this, so ts and value can be packed into one number that sorts by ts.
MEASURE_SPAN = 10_000
RISK_STEPS = 10_000
FEATURES = (
    "engine_temperature",
    "average_rpm",
    "temperature_rise",
    "rpm_rise",
    "usual_temperature",
    "usual_rpm",
    "recent_overheat",
)
# Each reading is exploded into two of three roles: overheat event (OUTCOME), prediction point
# (QUESTION) and feature source (EVIDENCE). Rows with equal ts sort in that order to avoid leakage:
# labels use only strictly later overheats, and history features only strictly earlier readings.
OUTCOME, QUESTION, EVIDENCE = 0, 1, 2


@job
def overheat_risk_model(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Model the probability that an engine overheats within five minutes of a normal reading.

    A logistic regression is trained on all but the last 72 hours and saved; metrics are reported
    on that holdout. If the training set lacks either class, every risk is the training base rate.

    Returns:
        One row per valid reading within the temperature limit: whether it was ``held_out``, whether
        the engine ``overheats`` within the horizon, and the predicted ``risk``.
    """
    run = Run(spark, settings, "overheat_risk_model")
    held_out = is_held_out(run.inputs.table("vehicle_info"))
    readings = in_range_readings(run.inputs.readings()).withColumn("held_out", held_out)
    examples_df = stage(examples(readings, run.settings.limits))
    train_df = examples_df.where(~F.col("held_out")).withColumn(
        "label", F.col("overheats").cast("double")
    )
    base_rate = train_df.agg(F.zeroifnull(F.avg("label"))).first()[0]
    if 0 < base_rate < 1:
        estimator = LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-4)
        model = fit_and_save(run, estimator, FEATURES, train_df)
        scored_df = model.transform(examples_df).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    else:
        scored_df = examples_df.withColumn("risk", F.lit(base_rate))
    run.report(**_compute_metrics(scored_df.where("held_out"), base_rate))
    return scored_df.select("log_seq", "vehicle_id", "held_out", "overheats", "risk")


def examples(readings: DataFrame, limits: AlertLimits) -> DataFrame:
    """Build features and the ``overheats`` label for readings within the temperature limit."""
    is_overheat = is_overheating(limits)
    role = F.col("role")
    roles = F.array(F.when(is_overheat, OUTCOME).otherwise(QUESTION), F.lit(EVIDENCE))

    def when_evidence(value: Column) -> Column:
        return F.when(role == EVIDENCE, value)

    def pack_with_ts(col_name: str) -> Column:
        return F.col("ts") * MEASURE_SPAN + F.col(col_name)

    exploded_df = readings.withColumn("role", F.explode(roles))
    timeline = (
        Series.of(exploded_df, ["vehicle_id"], ["ts", "role", "log_seq"])
        .running(
            earlier=(F.sum, when_evidence(F.lit(1))),
            sum_engine_temperature=(F.sum, when_evidence(F.col("engine_temperature"))),
            sum_average_rpm=(F.sum, when_evidence(F.col("average_rpm"))),
            last_engine_temperature=(
                F.max,
                when_evidence(pack_with_ts("engine_temperature")),
            ),
            last_average_rpm=(F.max, when_evidence(pack_with_ts("average_rpm"))),
            last_overheat=(F.max, when_evidence(F.when(is_overheat, F.col("ts")))),
        )
        .where(role != EVIDENCE)
        .remaining(next_overheat=(F.min, F.when(is_overheat, F.col("ts"))))
    )

    def compute_delta(col_name: str) -> Column:
        last_packed = F.col(f"last_{col_name}")
        is_recent = F.col("ts") - floor_div(last_packed, MEASURE_SPAN) <= HORIZON_MS
        return F.when(
            is_recent, F.col(col_name) - last_packed % MEASURE_SPAN
        ).otherwise(0)

    def compute_smoothed_mean(col_name: str) -> Column:
        total = F.zeroifnull(f"sum_{col_name}") + PRIOR_READINGS * F.col(col_name)
        return total / (F.zeroifnull("earlier") + PRIOR_READINGS)

    overheat_decay = F.exp((F.col("last_overheat") - F.col("ts")) / HORIZON_MS)
    return timeline.rows.where(role == QUESTION).select(
        "log_seq",
        "vehicle_id",
        "held_out",
        "engine_temperature",
        "average_rpm",
        is_true(F.col("next_overheat") - F.col("ts") <= HORIZON_MS).alias("overheats"),
        compute_delta("engine_temperature").alias("temperature_rise"),
        compute_delta("average_rpm").alias("rpm_rise"),
        compute_smoothed_mean("engine_temperature").alias("usual_temperature"),
        compute_smoothed_mean("average_rpm").alias("usual_rpm"),
        F.zeroifnull(overheat_decay).alias("recent_overheat"),
    )


def _compute_metrics(scored_df: DataFrame, base_rate: float) -> dict[str, float | None]:
    """Compute log loss and ROC AUC from a histogram with a fixed number of risk bins."""

    def sum_log_loss(risk: Column) -> Column:
        likelihood = F.when(F.col("overheats"), risk).otherwise(1 - risk)
        return F.sum(-F.log(clamp(likelihood, 1e-15, 1)))

    bins = sorted(
        scored_df.groupBy(F.floor(F.col("risk") * RISK_STEPS))
        .agg(
            F.count_if("overheats").alias("hot"),
            F.count_if(~F.col("overheats")).alias("cool"),
            sum_log_loss(F.col("risk")).alias("loss"),
            sum_log_loss(F.lit(base_rate)).alias("base_loss"),
        )
        .collect()
    )
    positives = negatives = concordant_pairs = 0
    for row in bins:
        concordant_pairs += row.hot * (negatives + row.cool / 2)
        positives = positives + row.hot
        negatives = negatives + row.cool
    if not (positives and negatives):
        return {"held_out_rows": positives + negatives}
    return {
        "held_out_rows": positives + negatives,
        "log_loss": sum(row.loss for row in bins) / (positives + negatives),
        "constant_log_loss": sum(row.base_loss for row in bins)
        / (positives + negatives),
        "area_under_roc": concordant_pairs / (positives * negatives),
    }
