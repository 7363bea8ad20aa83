"""Segments URL hosts and paths into words, and scores URLs by summing the word weights."""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

import numpy as np
import pyarrow as pa

from haulwatch.llm.kernels.memo import MemoCache

MAX_WORD_LENGTH = 24
NUM_FEATURES = 2**18
# Per-letter cost of an out-of-vocabulary word: about ln(26), a uniform choice among 26 letters.
LETTER_COST = 3.3
NAME_PATTERN = re.compile(r"[^\W\d_]+|\d+")
NUMBER_TOKEN = "0"
PATH_TOKEN_PREFIX = "/"


@dataclass(frozen=True)
class UnigramModel:
    """Negative log-probabilities for each known word and for an out-of-vocabulary word."""

    costs: dict[str, float]
    unknown_cost: float

    def segment(self, name: str) -> list[str]:
        """Split a name into its most likely words using the Viterbi algorithm."""
        # For each prefix, the minimum cost and the start index of its last word.
        best = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            starts = range(max(0, end - MAX_WORD_LENGTH), end)
            best.append(min((best[i][0] + self.cost(name[i:end]), i) for i in starts))
        words, end = [], len(name)
        while end:
            words.append(name[best[end][1] : end])
            end = best[end][1]
        return words[::-1]

    def cost(self, word: str) -> float:
        """Return the negative log-probability of a known or out-of-vocabulary word."""
        cost = self.costs.get(word)
        return self.unknown_cost + LETTER_COST * len(word) if cost is None else cost


@dataclass(frozen=True)
class UrlClassifier:
    """Multinomial naive Bayes: the prior log-odds of blocking and a weight per hashed token."""

    unigrams: UnigramModel
    prior: float
    weights: np.ndarray


def tokenize_urls(
    unigrams: UnigramModel, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    """Tokenize each (``host``, ``path``). Path tokens are prefixed; numbers map to one token."""
    cache = MemoCache(
        lambda name: [NUMBER_TOKEN] if name.isdecimal() else unigrams.segment(name)
    )

    def tokenize(text: str) -> list[str]:
        return [
            word for name in NAME_PATTERN.findall(text.lower()) for word in cache[name]
        ]

    for urls in batches:
        tokens = [
            tokenize(url["host"])
            + [PATH_TOKEN_PREFIX + word for word in tokenize(unquote(url["path"]))]
            for url in urls.to_pylist()
        ]
        yield pa.array(tokens, pa.list_(pa.string()))


def weigh_urls(
    classifier: UrlClassifier, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    """Yield the ``tokens`` of each URL and the log-``odds`` that it should be blocked."""
    for tokens in tokenize_urls(classifier.unigrams, batches):
        features = [
            zlib.crc32(token.encode()) % NUM_FEATURES
            for token in tokens.flatten().to_pylist()
        ]
        sums = np.bincount(
            tokens.value_parent_indices(), classifier.weights[features], len(tokens)
        )
        yield pa.StructArray.from_arrays(
            [tokens, classifier.prior + sums], ["tokens", "odds"]
        )
