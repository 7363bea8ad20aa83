"""Toxicity scoring with a lexicon learned from labelled documents.

Terms are fuzzy-matched to catch misspellings. The context of a match determines whether it targets
someone or is only quoted, and a small logistic regression turns document features into a score.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwatch.llm.columns import pack_columns, record, unpack_columns
from haulwatch.llm.kernels.lexicon import Lexicon, match_words, read_texts, split_texts
from haulwatch.llm.tasks import apply_kernel
from haulwatch.sinks.scratch import stage, temporary_scratch

EVIDENCE_SCHEMA = "peak double, density double, mentions double, terms array<string>"
# Minimum independent occurrences of a term in toxic texts: as a count, and per toxic example.
MIN_SUPPORT = 3
MIN_SUPPORT_SHARE = 0.003
MIN_PRECISION = 0.9
# Coefficients used without labels: one abusive term is just enough to flag a short text.
PRIOR = (-4.0, 3.5, 3.5, 0.0)
NEWTON_STEPS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and logistic regression coefficients (intercept, peak, density, mentions)."""

    lexicon: Lexicon
    coefficients: tuple[float, ...] = PRIOR


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = (),
    max_examples: int = 30_000,
    max_words: int = 20_000,
) -> ToxicityModel:
    """Learn a lexicon and its calibration from the ``text`` of labelled documents.

    Labels with a null field or no matching document are ignored. Conflicting labels for a document
    resolve to toxic, and texts are deduplicated. Without labels the model has only the seed terms.

    Args:
        labels: A DataFrame with ``doc_id`` and ``toxic`` (1 or 0).
        seed_terms: Lowercase words known to be abusive.
        max_examples: Maximum number of labelled documents to use, sampled by a hash of their ids.
        max_words: Maximum number of learned terms, and of allowlisted words that resemble them.
    """
    labels_df = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    labels_df = labels_df.join(documents.select("doc_id"), "doc_id", "semi")
    labels_df = labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    with temporary_scratch():
        sample_df = stage(
            labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
        )
        texts_df = documents.select("doc_id", "text").join(
            F.broadcast(sample_df), "doc_id"
        )
        texts_df = texts_df.select(F.xxhash64("text").alias("example"), "toxic", "text")
        examples = stage(texts_df.dropDuplicates(["example", "toxic"]))
        lexicon = _learn_lexicon(examples, seed_terms, max_words)
        evidence_df = examples.withColumn(
            "evidence", _extract_evidence(documents.sparkSession, lexicon)
        )
        train_data = np.array(
            sorted(
                evidence_df.select(
                    F.col("toxic").cast("double"), *_features()
                ).collect()
            )
        )
    train_data = train_data.reshape(-1, 1 + len(PRIOR))
    return ToxicityModel(lexicon, _fit_logistic(train_data[:, 1:], train_data[:, 0]))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row using only its full ``text``, without a shuffle.

    Null and empty texts get the same score as any text with no matches. All rows are preserved,
    including duplicates and rows with a null id.

    Returns:
        The input rows with ``toxicity`` from 0 to 1 and the matched ``toxic_terms``, including
        quoted ones. Existing columns with these names are replaced.
    """
    return unpack_columns(_score(documents, model), "toxicity", "toxic_terms")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`score_toxicity` scores below ``threshold``, unchanged."""
    return _score(documents, model).where(F.col("toxicity") < threshold).select("row.*")


def _score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    log_odds = sum(
        weight * feature for weight, feature in zip(model.coefficients, _features())
    )
    output_cols = {
        "toxicity": 1 / (1 + F.exp(-log_odds)),
        "toxic_terms": F.col("evidence.terms"),
    }
    packed_df = pack_columns(
        documents, evidence=_extract_evidence(documents.sparkSession, model.lexicon)
    )
    return packed_df.withColumns(output_cols)


def _extract_evidence(spark: SparkSession, lexicon: Lexicon) -> Column:
    return apply_kernel(spark, read_texts, lexicon, F.col("text"), EVIDENCE_SCHEMA)


def _features() -> list[Column]:
    return [
        F.lit(1.0),
        *(F.log1p(f"evidence.{name}") for name in ("peak", "density", "mentions")),
    ]


def _learn_lexicon(
    examples: DataFrame, seed_terms: Sequence[str], max_words: int
) -> Lexicon:
    counts_df = stage(_count_words(examples))
    support = F.col("support")
    clean_count = F.col("clean")
    min_support = max(MIN_SUPPORT, MIN_SUPPORT_SHARE * examples.where("toxic").count())
    terms_df = counts_df.where(
        (support >= min_support) & (support >= MIN_PRECISION * (support + clean_count))
    )
    terms_df = terms_df.select(
        "word", (support / (support + clean_count + MIN_SUPPORT)).alias("weight")
    )
    weights = dict(
        terms_df.orderBy(F.desc("weight"), "word").limit(max_words).collect()
    )
    lexicon = Lexicon(weights | dict.fromkeys(seed_terms, 1.0))

    # Fuzzy matches found in only one clean example are not allowlisted, so that calibration can
    # estimate how often new clean text contains an unseen false positive.
    edit_distance = apply_kernel(
        counts_df.sparkSession, match_words, lexicon, F.col("word"), "int"
    )
    benign_df = counts_df.where((clean_count > 1) & (clean_count > support)).withColumn(
        "edits", edit_distance
    )
    allowlist_df = (
        benign_df.where("edits > 0").orderBy(F.desc("clean"), "word").limit(max_words)
    )
    return Lexicon(
        lexicon.weights, frozenset(row.word for row in allowlist_df.collect())
    )


def _count_words(examples: DataFrame) -> DataFrame:
    """Return each ``word`` with the number of ``clean`` examples containing it and its ``support``.

    Support is the number of toxic examples containing the word, capped by the numbers of distinct
    preceding and following words in them. This keeps near-duplicates of one toxic text from
    inflating the support of all its words.
    """
    tokens = apply_kernel(
        examples.sparkSession, split_texts, None, F.col("text"), "array<string>"
    )
    clean_df = examples.where("NOT toxic").select(tokens.alias("words"))
    clean_df = clean_df.select(F.explode(F.array_distinct("words")).alias("word"))

    def add_context(word: Column, index: Column) -> Column:
        prev_hash, next_hash = (
            F.xxhash64(F.get("words", index + offset)) for offset in (-1, 1)
        )
        return record(word=word, aspects=F.array("example", prev_hash, next_hash))

    toxic_df = examples.where("toxic").select("example", tokens.alias("words"))
    support_df = (
        toxic_df.select(F.inline(F.transform("words", add_context)))
        .select("word", F.posexplode("aspects").alias("aspect", "value"))
        .groupBy("word", "aspect")
        .agg(F.count_distinct("value").alias("support"))
    )
    clean_counts_df = clean_df.groupBy("word").agg(F.count("*").alias("clean"))
    by_word = clean_counts_df.unionByName(support_df, allowMissingColumns=True).groupBy(
        "word"
    )
    return by_word.agg(
        F.max("clean").alias("clean"), F.min("support").alias("support")
    ).fillna(0)


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Return the MAP coefficients under a unit-variance normal prior centred on ``PRIOR``."""
    coefficients = np.array(PRIOR)
    for _ in range(NEWTON_STEPS):
        probs = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (probs - labels) + coefficients - PRIOR
        hessian = (features.T * probs * (1 - probs)) @ features + np.eye(len(PRIOR))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.linalg.norm(step))
    return tuple(coefficients.tolist())
