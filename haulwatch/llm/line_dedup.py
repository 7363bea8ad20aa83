"""Removes boilerplate lines shared across documents, such as menus, banners and licence notices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulwatch.llm.columns import (
    WHITE_SPACE,
    ascii_lower,
    let,
    null_to_empty,
    pack_columns,
    unpack_columns,
)
from haulwatch.sinks.scratch import stage
from haulwatch.tuning import SHUFFLE_PARTITIONS

# Use 128 bits, since a corpus has enough lines for a 64-bit hash to collide.
LINE_HASH_COLUMNS = ("hash_a", "hash_b")
SALTS_PER_TASK = 4


def drop_repeated_lines(
    documents: DataFrame,
    min_documents: int = 2,
    min_length: int = 10,
    keep_first: bool = True,
) -> DataFrame:
    """Remove lines that appear in at least ``min_documents`` documents from each ``text``.

    Texts are split on line feeds, and lines are compared after trimming ASCII whitespace and
    lowercasing ASCII letters. Counting shuffles only hashes and line numbers; the texts are
    shuffled at most once, for the join with the line numbers to drop.

    A null or empty text counts as one empty line and is unchanged; a text whose lines are all
    dropped becomes empty. Rows with the same ``doc_id`` count as one document, and each is cleaned.
    Rows with a null id are neither counted nor changed.

    Args:
        min_documents: Drop a line if it appears in at least this many distinct documents.
        min_length: Always keep lines with fewer code points than this after trimming.
        keep_first: Keep a repeated line in the document with the smallest id that contains it.

    Returns:
        The input rows with the cleaned ``text``, ``n_lines`` (before cleaning) and ``n_dropped``.
        The last two overwrite any existing columns with the same names.
    """
    # The text hash distinguishes rows that share an id.
    packed = pack_columns(documents, doc_id=F.col("doc_id"), version=F.xxhash64("text"))
    repeated = _find_repeated_lines(
        stage(_hash_lines(packed, min_length)), min_documents
    )
    if keep_first:
        repeated = repeated.where(F.col("doc_id") != F.col("first_holder"))
    to_drop = repeated.groupBy("doc_id", "version").agg(
        F.collect_set("number").alias("dropped")
    )

    text = F.col("row.text")
    cleaned = F.when(F.isnull("dropped"), text).otherwise(
        let(_split_lines(text), _join_remaining)
    )
    result = packed.join(to_drop, ["doc_id", "version"], "left").select(
        F.col("row").withField("text", cleaned).alias("row"),
        F.size(_split_lines(text)).cast("bigint").alias("n_lines"),
        F.zeroifnull(F.array_size("dropped")).cast("bigint").alias("n_dropped"),
    )
    return unpack_columns(result, "n_lines", "n_dropped")


def _split_lines(text: Column) -> Column:
    return F.split(null_to_empty(text), "\n")


def _join_remaining(lines: Column) -> Column:
    remaining = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped")
    return F.array_join(F.transform(remaining, lambda index: lines[index]), "\n")


def _hash_lines(packed: DataFrame, min_length: int) -> DataFrame:
    numbered_lines = F.posexplode(_split_lines(F.col("row.text"))).alias(
        "number", "line"
    )
    trimmed = F.btrim("line", F.lit(WHITE_SPACE))
    hashes = (F.xxhash64(F.lit(name), "key").alias(name) for name in LINE_HASH_COLUMNS)
    return (
        packed.where(F.isnotnull("doc_id"))
        .select("doc_id", "version", numbered_lines)
        .where(F.length(trimmed) >= min_length)
        .withColumn("key", ascii_lower(trimmed))
        .select("doc_id", "version", "number", *hashes)
    )


def _find_repeated_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """Return the repeated lines, with the smallest ``doc_id`` per line hash as ``first_holder``.

    Lines are salted to avoid skew, so a line that appears in every document is counted and joined
    across all tasks. Salting by document keeps distinct document counts additive across salts.
    """
    num_salts = SALTS_PER_TASK * SHUFFLE_PARTITIONS.get(lines.sparkSession)
    salted = lines.withColumn("salt", F.pmod(F.hash("doc_id"), F.lit(num_salts)))
    partial_counts = salted.groupBy(*LINE_HASH_COLUMNS, "salt").agg(
        F.count_distinct("doc_id").alias("holders"),
        F.min("doc_id").alias("first_holder"),
    )
    line_window = Window.partitionBy(*LINE_HASH_COLUMNS)
    totals = {
        "holders": F.sum("holders").over(line_window),
        "first_holder": F.min("first_holder").over(line_window),
    }
    frequent = partial_counts.withColumns(totals).where(
        F.col("holders") >= min_documents
    )
    return salted.join(frequent, [*LINE_HASH_COLUMNS, "salt"])
