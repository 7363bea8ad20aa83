"""Reports that run each operator on a full table in a corpus directory, hashing long values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwatch.llm import corpus, tokenization, url_filter
from haulwatch.llm.columns import null_to_empty, word_count
from haulwatch.llm.corpus import read_table
from haulwatch.llm.embedding_dedup import cluster_by_cosine
from haulwatch.llm.jaccard_join import cluster_by_jaccard
from haulwatch.llm.line_dedup import drop_repeated_lines
from haulwatch.llm.mixing import plan_mix
from haulwatch.llm.secret_scan import PATTERNS, RANDOM, find_secrets
from haulwatch.llm.sharding import assign_shards, stored_bytes
from haulwatch.llm.top_k import quantise, top_k
from haulwatch.llm.toxicity import score_toxicity
from haulwatch.sinks.scratch import stage


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets detected in each document.

    Returns:
        ``doc_id``; ``n_assign``, ``n_access`` and ``n_hex``, the match counts per pattern;
        ``base_sha256`` of their spans; ``spans``, all findings as comma-separated
        ``kind:start:end``; and ``n_random``, the number found only by the randomness tests. A
        pattern's span covers the full match, so an assignment's span starts at the key name.
    """

    def count_findings(kind: str) -> Column:
        findings = F.filter("secrets", lambda secret: secret.kind == kind)
        return F.size(findings).cast("bigint").alias(f"n_{kind}")

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
        return F.array_join(spans, ",")

    return find_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(count_findings(pattern.kind) for pattern in PATTERNS),
        _sha256(format_spans(F.filter("secrets", lambda s: s.kind != RANDOM))).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        count_findings(RANDOM),
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards balanced by bytes and clustered by source, language and size.

    Returns:
        ``doc_id``, ``size``, ``text_crc32``, ``law`` (the balancing criterion), ``shard``,
        ``slot``, ``grown_shard`` and ``curve_index``. ``grown_shard`` is null because adding a
        shard moves every boundary.
    """
    metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        "lang",
        stored_bytes().alias("size"),
        F.crc32(null_to_empty("text")).alias("text_crc32"),
    )
    dimensions = ["source", "lang", "size"]
    return assign_shards(
        stage(metadata), corpus.NUM_SHARDS, dimensions, "bytes", "size"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix the same size as the corpus.

    Returns:
        ``doc_id``, its ``size`` in words, its source's ``source_size`` and ``target``, ``taken``
        (the word count across all copies) and ``copies``.
    """
    documents = read_table(spark, data_dir, "documents")
    doc_sizes = stage(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    planned = plan_mix(doc_sizes, corpus.SOURCE_WEIGHTS, size="size")
    return planned.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the first document that contains it.

    Returns:
        ``doc_id``, ``n_lines``, ``n_dropped`` and ``kept_sha256`` of the remaining text.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    text_hash = _sha256(null_to_empty("text")).alias("kept_sha256")
    return drop_repeated_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", text_hash
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document and decode the tokens back to text.

    Returns:
        ``doc_id``, ``n_tokens``, ``ids_sha256`` of the comma-separated token ids, and
        ``decoded_sha256``.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return tokenization.round_trip(
        documents, corpus.load_tokenizer_vocabulary()
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        _sha256(F.btrim(F.to_json("token_ids"), F.lit("[]"))).alias("ids_sha256"),
        _sha256(F.col("decoded_text")).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding by quantised dot product.

    Returns:
        ``query_id``, ``rank``, ``vec_id`` and ``score``.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding").alias("vector"))
    queries = vectors.where(F.col("vec_id") % corpus.QUERY_STRIDE == 0)
    return top_k(queries, vectors, corpus.NUM_NEIGHBOURS)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.9.

    Returns:
        ``vec_id``, ``n_links``, ``component_id`` and ``kept``.
    """
    return cluster_by_cosine(read_table(spark, data_dir, "embeddings"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL.

    Names in URLs are segmented using unigram counts from the page texts. Pages are unlabelled, so
    the classifier is trained on weak labels: whether the host contains a seed word.

    Returns:
        ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``block_score`` and space-separated
        ``tokens``.
    """
    pages = read_table(spark, data_dir, "pages")
    urls = pages.select("page_id", "url")
    texts = pages.select(url_filter.extract_visible_text("html").alias("text"))
    unigrams = url_filter.count_unigrams(texts)
    classifier = url_filter.fit_url_classifier(
        urls, url_filter.has_seed_word(), unigrams
    )
    tokens = F.array_join("tokens", " ").alias("tokens")
    classified = url_filter.classify_urls(urls, classifier, corpus.URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score", tokens
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained on 80% of the labels.

    Returns:
        ``doc_id``, whether its label was ``held_out``, the ``score`` from 0 to 1, and
        ``predicted``, which is 1 when the score is at least 0.5.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_toxicity(
        documents, corpus.train_toxicity_model(documents, data_dir)
    ).select(
        "doc_id",
        corpus.is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8.

    Returns:
        ``doc_id``, ``n_shingles`` and ``component_id``.
    """
    return cluster_by_jaccard(read_table(spark, data_dir, "documents"))


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)
