"""Detects credentials in text, using regexes for known formats and randomness tests for the rest.

Every long run of key characters is a candidate. Its encoding is inferred from its characters, and
three tests check whether it could be uniformly random over that alphabet. Short candidates are more
likely to pass by chance, so thresholds are calibrated per encoding and length bucket, using all
candidates in the corpus, to bound the estimated false discovery rate (FDR).
"""

import string
from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulwatch.llm.columns import let, null_to_empty, record, running_sums
from haulwatch.sinks.scratch import stage


class SecretPattern(NamedTuple):
    """A known secret format. The secret is group 1 of ``regex`` and must end where the match ends."""

    kind: str
    regex: str
    min_length: int


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]+)", 16),
    SecretPattern("hex", r"([0-9a-f]{32,})", 32),
)
RANDOM = "random"

# Character classes of each key encoding, ordered by increasing alphabet size.
ENCODINGS = {
    "hex": (string.digits, "abcdef"),
    "hex_upper": (string.digits, "ABCDEF"),
    "base32": (string.ascii_uppercase, "234567"),
    "base36": (string.digits, string.ascii_lowercase),
    "base36_upper": (string.digits, string.ascii_uppercase),
    "base62": (string.ascii_uppercase, string.ascii_lowercase, string.digits),
    "base64": (string.ascii_uppercase, string.ascii_lowercase, string.digits, "+/"),
    "base64_url": (string.ascii_uppercase, string.ascii_lowercase, string.digits, "-_"),
}
KEY_CHARACTER = "[A-Za-z0-9+/_-]"
RUN_OF_ONE_CLASS = "[0-9]+|[a-z]+|[A-Z]+|[+/_-]+"

# A grade is a p-value in thousandths. Grade 0 never passes; CONFIDENT_GRADE and above always do.
NUM_GRADES = 1000
CONFIDENT_GRADE = 200


def find_secrets(
    documents: DataFrame,
    patterns: Sequence[SecretPattern] = PATTERNS,
    min_length: int = 16,
    false_discovery_rate: float = 0.05,
    whole_matches: bool = False,
) -> DataFrame:
    """Find secrets in the ``text`` of each row. The texts are read once and never shuffled.

    A null or empty text has no secrets. Each input row produces one output row, including
    duplicates and rows with a null ``doc_id``. Other columns are ignored.

    Args:
        patterns: Known secret formats. Matches are leftmost and do not overlap within one kind.
        min_length: The minimum length of a candidate to test for randomness.
        false_discovery_rate: The tolerated fraction of false positives among ``random`` findings.
        whole_matches: Start a pattern's span at the full match rather than at the secret, for
            example at the key name in ``token=...``.

    Returns:
        ``doc_id`` and ``secrets``, an array of (kind, start, end) sorted by start and then by the
        order of ``patterns``. Offsets are in code points, zero-based and end-exclusive. Kind
        ``random`` marks a candidate that passed the tests, unless a pattern found the same secret.
    """
    text = null_to_empty("text")
    known = F.concat(
        F.array().cast(
            "array<struct<start: int, rank: int, end: int, match_start: int>>"
        ),
        *(
            _find_known_secrets(text, pattern, rank)
            for rank, pattern in enumerate(patterns)
        ),
    )
    candidates = F.transform(
        _find_match_spans(text, f"({KEY_CHARACTER}{{{min_length},}})"), _grade_candidate
    )
    # Stage only offsets and grades, never the secrets themselves.
    scanned = stage(
        documents.select("doc_id", known.alias("known"), candidates.alias("runs"))
    )

    thresholds = _fdr_thresholds(scanned.select(F.inline("runs")), false_discovery_rate)
    passed = F.filter("runs", lambda run: run.grade >= thresholds[run.stratum])
    unmatched = F.array_except(
        F.transform(passed, _encode_span), F.transform("known", _encode_span)
    )
    start_field = "match_start" if whole_matches else "start"
    matched = F.transform(
        "known", lambda s: record(start=s[start_field], rank=s.rank, end=s.end)
    )
    findings = F.concat(
        matched, F.transform(unmatched, lambda s: _decode_ranked_span(s, len(patterns)))
    )
    kinds = F.lit([*(pattern.kind for pattern in patterns), RANDOM])

    def label_span(span: Column) -> Column:
        return record(kind=kinds[span.rank], start=span.start, end=span.end)

    return scanned.select(
        "doc_id", F.transform(F.sort_array(findings), label_span).alias("secrets")
    )


def infer_encoding(token: Column) -> Column:
    """Return the smallest encoding that covers the token as a struct, or null if there is none.

    A token with a single character class, such as a word or a number, is not evidence of a small
    alphabet and is treated as base62.
    """

    def select_encoding(is_mixed: Column) -> Column:
        def covers_token(encoding: Column) -> Column:
            return (is_mixed | (encoding.symbols >= 62)) & (
                F.btrim(token, encoding.alphabet) == ""
            )

        return F.get(
            F.filter(F.array(*map(_describe_encoding, ENCODINGS)), covers_token), 0
        )

    return let(F.regexp_count(token, F.lit(RUN_OF_ONE_CLASS)) > 1, select_encoding)


def randomness_statistics(token: Column, encoding: Column) -> dict[str, Column]:
    """Return each test's z-score, which is approximately standard normal for a random token."""
    return {
        "uniformity": _uniformity_statistic(token, encoding),
        "runs": _runs_statistic(token, encoding),
        "serial_correlation": _serial_correlation(token, encoding),
    }


def randomness_p_value(token: Column, encoding: Column) -> Column:
    """Return the p-value of the most extreme test statistic, Sidak-corrected for multiple tests."""
    z_scores = randomness_statistics(token, encoding)
    max_abs_z = F.greatest(*(F.abs(z_score) for z_score in z_scores.values()))
    return 1 - F.pow(1 - let(max_abs_z, _two_sided_p_value), len(z_scores))


def _describe_encoding(name: str) -> Column:
    alphabet = "".join(ENCODINGS[name])
    class_probs = [len(characters) / len(alphabet) for characters in ENCODINGS[name]]
    return record(
        label=name,
        alphabet=alphabet,
        symbols=float(len(alphabet)),
        two_alike=sum(prob**2 for prob in class_probs),
        three_alike=sum(prob**3 for prob in class_probs),
    )


def _uniformity_statistic(token: Column, encoding: Column) -> Column:
    """Compute Pearson's chi-squared over the alphabet as a Wilson-Hilferty z-score."""
    length = F.octet_length(token)
    dof = encoding.symbols - 1

    def add_squared_count(acc: Column, symbol: Column) -> Column:
        return acc + F.pow(length - F.octet_length(F.replace(token, symbol)), 2)

    sum_of_squares = F.aggregate(
        F.split(encoding.alphabet, ""), F.lit(0.0), add_squared_count
    )
    chi_squared = encoding.symbols * sum_of_squares / length - length
    variance = 2 / (9 * dof)
    return (F.cbrt(chi_squared / dof) - (1 - variance)) / F.sqrt(variance)


def _runs_statistic(token: Column, encoding: Column) -> Column:
    """Standardise the number of character class transitions by its exact mean and variance."""
    n_pairs = F.octet_length(token) - 1
    p_same = encoding.two_alike
    transitions = F.regexp_count(token, F.lit(RUN_OF_ONE_CLASS)) - 1
    variance = n_pairs * p_same * (1 - p_same) + 2 * (n_pairs - 1) * (
        encoding.three_alike - p_same**2
    )
    return F.try_divide(transitions - n_pairs * (1 - p_same), F.sqrt(variance))


def _serial_correlation(token: Column, encoding: Column) -> Column:
    """Compute the lag-1 autocorrelation of the symbols' alphabet indices as a z-score."""
    mean = (encoding.symbols + 1) / 2
    variance = (encoding.symbols**2 - 1) / 12
    n_pairs = F.octet_length(token) - 1

    def sum_lagged_products(values: Column) -> Column:
        products = F.transform(
            F.slice(values, 2, n_pairs), lambda value, i: value * values[i]
        )
        return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)

    centred = F.transform(
        F.split(token, ""), lambda char: F.instr(encoding.alphabet, char) - mean
    )
    return F.try_divide(let(centred, sum_lagged_products), variance * F.sqrt(n_pairs))


def _two_sided_p_value(z: Column) -> Column:
    """Approximate the two-sided normal tail probability of ``z``, following Derenzo (1977)."""
    return F.exp(-((83 * z + 351) * z + 562) * z / (703 + 165 * z))


def _grade_candidate(run: Column) -> Column:
    def compute_grade(encoding: Column) -> Column:
        length_bucket = F.floor(2 * F.log2(run.end - run.start))
        raw_grade = F.coalesce(
            F.floor(NUM_GRADES * randomness_p_value(run.value, encoding)), F.lit(0)
        )
        return record(
            start=run.start,
            end=run.end,
            stratum=F.concat_ws("/", encoding.label, length_bucket),
            grade=F.least(raw_grade, F.lit(CONFIDENT_GRADE)),
        )

    return let(infer_encoding(run.value), compute_grade)


def _fdr_thresholds(candidates: DataFrame, false_discovery_rate: float) -> Column:
    """Build a map from each stratum to the lowest grade whose estimated FDR is within the limit.

    Random tokens have uniform p-values, and other tokens rarely reach ``CONFIDENT_GRADE``. The
    count at that grade therefore estimates the number of random tokens above any lower grade
    (Storey, 2002), and any excess counts as false positives. Each encoding has at most 62 strata.
    """
    counts = candidates.where("grade > 0").groupBy("stratum", "grade").count()
    window = Window.partitionBy("stratum").orderBy(F.desc("grade"))
    n_confident = F.sum(
        F.when(F.col("grade") == CONFIDENT_GRADE, F.col("count")).otherwise(0)
    ).over(window)
    expected_random = (
        (n_confident + 1)
        * (NUM_GRADES - F.col("grade"))
        / (NUM_GRADES - CONFIDENT_GRADE)
    )
    rates = counts.withColumn("rate", 1 - expected_random / F.sum("count").over(window))
    thresholds = (
        rates.where(F.col("rate") <= false_discovery_rate)
        .groupBy("stratum")
        .min("grade")
    )
    return F.create_map(*map(F.lit, chain(*thresholds.collect()))).cast(
        "map<string, int>"
    )


def _find_match_spans(text: Column, regex: str) -> Column:
    """Return (start, end, value) for group 1 of every match, plus the full match's ``match_start``.

    Spark does not return match offsets, so they are derived from cumulative match and gap lengths.
    """

    def build_span(match: Column, end: Column) -> Column:
        start = end - F.length(match.value)
        match_start = end - F.length(match.whole)
        return record(start=start, end=end, value=match.value, match_start=match_start)

    def locate_matches(full_matches: Column) -> Column:
        gaps = F.slice(F.split(text, regex), 1, F.size(full_matches))
        values = F.regexp_extract_all(text, F.lit(regex), 1)
        matches = F.zip_with(
            full_matches, values, lambda match, value: record(whole=match, value=value)
        )
        lengths = F.zip_with(
            gaps, full_matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(matches, let(lengths, running_sums), build_span)
        return F.when(F.size(full_matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(regex), 0), locate_matches)


def _find_known_secrets(text: Column, pattern: SecretPattern, rank: int) -> Column:
    def add_rank(match: Column) -> Column:
        return record(
            start=match.start, rank=rank, end=match.end, match_start=match.match_start
        )

    matches = _find_match_spans(text, pattern.regex)
    valid_matches = F.filter(
        matches, lambda match: match.end - match.start >= pattern.min_length
    )
    return F.transform(valid_matches, add_rank)


def _encode_span(span: Column) -> Column:
    """Pack start and end into a bigint, because Spark's set operations compare structs pairwise."""
    return F.shiftleft(span.start.cast("bigint"), 32) + span.end


def _decode_ranked_span(encoded_span: Column, rank: int) -> Column:
    start = F.shiftright(encoded_span, 32)
    end = encoded_span % 2**32
    return record(start=start.cast("int"), rank=rank, end=end.cast("int"))
