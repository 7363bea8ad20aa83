"""Mixes sources to target weights by systematic sampling.

The documents of a source are assigned consecutive intervals whose lengths are their expected copy
counts. The intervals are shifted by one random offset, and a document is emitted once per integer
in its interval. Documents are ordered by size, so a source deviates from its target by less than
the size of its largest document.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwatch.functions import ColumnOrName, as_column
from haulwatch.llm.columns import (
    null_to_empty,
    pack_columns,
    record,
    unpack_columns,
    word_count,
)
from haulwatch.llm.prefix_sums import PrefixSums
from haulwatch.operators.lookup import lookup_join
from haulwatch.operators.series import Series
from haulwatch.sinks.scratch import stage

Weights = Mapping[str | None, float] | Sequence[float]

# Sum expected copy counts as decimals so that results do not depend on summation order.
COPY_DIGITS = 12
COPIES_TYPE = f"decimal(27, {COPY_DIGITS})"
HASH_BITS = 30


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 3,
    size: ColumnOrName | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    A null ``source`` is treated as its own source. Null and empty texts have size 0, and a source
    with only such texts gets no copies. Duplicate rows and rows with a null ``doc_id`` are sampled
    individually; among rows with the same id, source and size, which one gets an extra copy is
    nondeterministic. Otherwise the result depends only on the rows and the seed.

    Args:
        weights: A mapping of source name to weight; unlisted sources get 0. A sequence is assigned
            round-robin to the sources sorted by name, nulls last.
        budget: The size of the mix, as a fraction of the total size of all documents.
        max_epochs: The maximum number of copies per document. Any resulting shortfall in a source
            is redistributed to the others in proportion to their weights.
        size: The size of each row, below ``2 ** 32``. Defaults to the word count of ``text``.

    Returns:
        The input rows with ``size``, their source's ``source_size`` and ``target``, and ``copies``.
        These overwrite any existing columns with the same names.
    """
    planned = _sample(documents, weights, budget, max_epochs, size, seed)
    return unpack_columns(planned, "size", "source_size", "target", "copies")


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 3,
    size: ColumnOrName | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the input rows unchanged, each repeated by its copy count from :func:`plan_mix`."""
    planned = _sample(documents, weights, budget, max_epochs, size, seed)
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return planned.select("row", repeats).select("row.*")


def _sample(
    documents: DataFrame,
    weights: Weights,
    budget: float,
    max_epochs: int,
    size: ColumnOrName | None,
    seed: int,
) -> DataFrame:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_epochs) < 0:
        raise ValueError(
            "weights are needed, and no weight, budget or limit may be negative"
        )
    size = word_count("text") if size is None else as_column(size).cast("bigint")
    packed = pack_columns(
        documents,
        # Wrap the source in a struct to get a null-safe join key.
        group=record(source=F.col("source").cast("string")),
        size=F.greatest(size, F.lit(0)),
        tie=F.col("doc_id"),
    )
    jitter = F.pmod(F.xxhash64(F.lit(seed), "tie"), F.lit(2**HASH_BITS))
    packed = packed.withColumn("position", F.shiftleft("size", HASH_BITS) + jitter)
    projection = stage(packed.drop("row"))

    sources = stage(projection.groupBy("group").agg(F.sum("size").alias("source_size")))
    sources = _set_targets(_assign_weights(sources, weights), budget, max_epochs)
    sampling_rate = F.zeroifnull(F.try_divide("target", "source_size")).cast(
        COPIES_TYPE
    )
    sources = stage(
        sources.select("group", "source_size", "target", sampling_rate.alias("amount"))
    )

    prefix_sums = PrefixSums.of(
        lookup_join(projection, sources, "group", ["position"]), bulk="size"
    )
    random_offset = F.pmod(F.xxhash64(F.lit(seed), "group"), F.lit(10**COPY_DIGITS))
    start = F.col("amount_before") + (random_offset / 10**COPY_DIGITS).cast(COPIES_TYPE)
    copies = F.floor(start + F.col("amount")) - F.floor(start)
    return (
        prefix_sums.bringing(sources)
        .add_to(packed)
        .withColumn("copies", copies.cast("int"))
    )


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    name = F.col("group.source")
    if isinstance(weights, Mapping):
        cases = (
            F.when(name.eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    order = {"last": name.isNull().cast("int"), "name": null_to_empty(name)}
    numbered = Series.of(sources.withColumns(order), [], [*order]).running(
        number=(F.sum, F.lit(1))
    )
    index = ((F.col("number") - 1) % len(weights)).cast("int")
    return numbered.rows.withColumn(
        "weight", F.lit([float(weight) for weight in weights])[index]
    )


def _set_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Set targets by water-filling: raise the size per unit weight until no more sources are capped."""
    weight = F.col("weight")
    capacity = max_epochs * F.col("source_size").cast("double")
    scale = 0.0
    while True:
        is_capped = scale * weight >= capacity
        remaining = budget * F.sum("source_size") - F.zeroifnull(
            F.sum(F.when(is_capped, capacity))
        )
        next_scale = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", F.least(scale * weight, capacity))
        scale = next_scale
