"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage takes a session, the previous stage's output, and the corpus directory. All stages but
the last preserve the input columns. See the underlying operators for how nulls, duplicate rows and
rows without an id are handled. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwatch.llm import corpus, tokenization
from haulwatch.llm.columns import null_to_empty
from haulwatch.llm.jaccard_join import drop_near_duplicates
from haulwatch.llm.line_dedup import drop_repeated_lines
from haulwatch.llm.mixing import mix_sources
from haulwatch.llm.toxicity import drop_toxic
from haulwatch.sinks.scratch import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Documents with null or empty text are kept."""
    return drop_toxic(docs, corpus.train_toxicity_model(docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across documents, keeping each line only in its first document.

    No rows are dropped, and ``n_chars`` is updated wherever lines were removed.
    """
    metadata = F.struct("*").withField("text", F.lit("")).alias("whole")
    deduped_df = drop_repeated_lines(docs.select("doc_id", "text", metadata))
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("whole.n_chars")
    )
    updated_row = (
        F.col("whole").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return deduped_df.select(updated_row.alias("whole")).select("whole.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts with no words are not clustered."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the target source weights."""
    return mix_sources(docs, corpus.SOURCE_WEIGHTS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and check whether its token ids decode back to the original text.

    Returns:
        ``doc_id``, ``lang``, ``source``, ``token_ids``, ``n_tokens`` and ``round_trips``. Null
        text is treated as empty.
    """
    return tokenization.round_trip(docs, corpus.load_tokenizer_vocabulary()).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded_text") == null_to_empty("text")).alias("round_trips"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("source_mix", mix_to_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES[:-1]:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
