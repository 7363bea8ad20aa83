"""Table readers and preprocessing settings for a corpus directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwatch.llm.kernels.pieces import Vocabulary
from haulwatch.llm.tokenization import load_vocabulary
from haulwatch.llm.toxicity import ToxicityModel, fit_toxicity
from haulwatch.llm.url_filter import ALLOW, BLOCK, Rule

NUM_SHARDS = 40
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_MODEL_FILE = "piece_bpe_32k.model"
NUM_NEIGHBOURS = 5
QUERY_STRIDE = 50
NUM_FOLDS = 5
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(f"{os.fspath(data_dir).rstrip('/')}/{table_name}.parquet")


def is_held_out() -> Column:
    """Check whether a document is in the held-out fold, whose labels are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the corpus labels, excluding the held-out fold."""
    labels_df = read_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels_df.where(~is_held_out()))


def load_tokenizer_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the tokenizer vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_MODEL_FILE)
    )
