"""Fuzzy-matches lexicon terms in text, and weights each match by its context."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from haulwatch.llm.kernels.memo import MemoCache

EVIDENCE_TYPE = pa.struct(
    {
        "peak": pa.float64(),
        "density": pa.float64(),
        "mentions": pa.float64(),
        "terms": pa.list_(pa.string()),
    }
)
WORD_PATTERN = re.compile(r"[^\W_]+(?:[@$*][^\W_]+)*")
# Maps digits and symbols to the letters they resemble.
LEETSPEAK_TABLE = str.maketrans("013457@$", "oieastas")
# The minimum term lengths that allow one edit and two edits, respectively.
EDIT_LENGTH_THRESHOLDS = (5, 9)
WEIGHT_BY_EDITS = (1.0, 0.5, 0.25)
MAX_TRANSITIONS = 300_000

CONTEXT_TOKENS = 10
REPORT_TOKENS = 4
PEAK_TOKENS = 100
OPENING_QUOTES = tuple("\"'“‘„«")
CLOSING_QUOTES = tuple("\"'”’“»")
PUNCTUATION = ".,;:!?()[]"
# Reported-speech and second-person words in English, German, French and Spanish.
REPORTED_SPEECH_WORDS = frozenset(
    "said says wrote called calls calling shouted quoted word words term insult slur "
    "sagte schrieb nannte wort dit écrit traité mot dijo escribió llamó palabra".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your you're yourself dich dir bist toi vous tu tú eres usted".split()
)
QUOTED_SHARE, REPORTED_SHARE = 0.05, 0.25
SECOND_PERSON_FACTOR = 1.5


@dataclass(frozen=True)
class Lexicon:
    """Terms with weights up to 1, and an allowlist of words that resemble misspelled terms."""

    weights: dict[str, float]
    harmless: frozenset[str] = frozenset()


class Match(NamedTuple):
    """The closest term to a word, with its edit distance."""

    edits: int
    term: str


@dataclass(eq=False)
class _Node:
    """A trie node, with the maximum edit distance allowed by any term in its subtree."""

    children: dict[str, "_Node"] = field(default_factory=dict)
    term: str | None = None
    budget: int = 0


@dataclass(eq=False)
class _State:
    """An automaton state: the trie nodes reachable for the input so far, with edit distances."""

    edits: dict[_Node, int]
    match: Match | None
    after: dict[str, "_State"] = field(default_factory=dict)


class LevenshteinAutomaton:
    """The Levenshtein automaton of a word, intersected with the trie of all terms.

    The product automaton is determinised lazily and cached across words. Once the cache is warm,
    matching costs one lookup per letter, regardless of the number of terms.
    """

    def __init__(self, terms: Iterable[str]):
        self._root = _Node()
        for term in terms:
            path = [self._root]
            for letter in term:
                path.append(path[-1].children.setdefault(letter, _Node()))
            path[-1].term = term
            for node in path:
                node.budget = max(node.budget, max_edit_distance(term))
        self._forget()

    def closest(self, word: str) -> Match | None:
        """Return the closest term within its edit limit, if any. Ties break lexicographically."""
        if self._transitions > MAX_TRANSITIONS:
            self._forget()
        state = self._start
        for letter in word:
            state = state.after.get(letter) or self._read(state, letter)
            if not state.edits:
                break
        return state.match

    def _forget(self) -> None:
        self._states: dict[frozenset, _State] = {}
        self._transitions = 0
        self._start = self._state([(self._root, 0)])

    def _read(self, state: _State, letter: str) -> _State:
        frontier = []
        for node, edits in state.edits.items():
            frontier.append((node, edits + 1))
            frontier += [
                (child, edits + (label != letter))
                for label, child in node.children.items()
            ]
        self._transitions += 1
        return state.after.setdefault(letter, self._state(frontier))

    def _state(self, frontier: list[tuple[_Node, int]]) -> _State:
        """Return the state for the ``frontier`` nodes and those reachable by skipping letters."""
        distances: dict[_Node, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < distances.get(node, node.budget + 1):
                distances[node] = edits
                if edits < node.budget:
                    frontier += [(child, edits + 1) for child in node.children.values()]
        key = frozenset(distances.items())
        if key not in self._states:
            candidates = (
                Match(edits, node.term)
                for node, edits in distances.items()
                if node.term
            )
            matches = (
                match
                for match in candidates
                if match.edits <= max_edit_distance(match.term)
            )
            self._states[key] = _State(distances, min(matches, default=None))
        return self._states[key]


class EvidenceExtractor:
    """Extracts evidence of abusive language from texts."""

    def __init__(self, lexicon: Lexicon):
        self._lexicon = lexicon
        self._automaton = LevenshteinAutomaton(lexicon.weights)
        self._finds = MemoCache(self._find)

    def evidence(self, text: str | None) -> dict:
        """Return the peak and mean abuse score per window, the mention score and matched terms."""
        tokens = (text or "").lower().split()
        matches = list(map(self._finds.__getitem__, tokens))
        if not any(matches):
            return {"peak": 0.0, "density": 0.0, "mentions": 0.0, "terms": []}
        positions = [i for i, token_matches in enumerate(matches) if token_matches]
        weights = np.array([sum(weight for _, weight in matches[i]) for i in positions])
        attribution, targeting = np.array(
            [_context_weights(tokens, i) for i in positions]
        ).T
        cumulative_scores = np.concatenate(
            [[0.0], np.cumsum(weights * attribution * targeting)]
        )
        window_ends = np.searchsorted(positions, np.add(positions, PEAK_TOKENS))
        return {
            "peak": (cumulative_scores[window_ends] - cumulative_scores[:-1]).max(),
            "density": cumulative_scores[-1] / max(1, len(tokens) / PEAK_TOKENS),
            "mentions": weights @ (1 - attribution),
            "terms": sorted({term for i in positions for term, _ in matches[i]}),
        }

    def _find(self, token: str) -> tuple[tuple[str, float], ...]:
        matches = []
        for word in extract_words(token):
            match = self._automaton.closest(word)
            if match and not (match.edits and word in self._lexicon.harmless):
                weight = (
                    self._lexicon.weights[match.term] * WEIGHT_BY_EDITS[match.edits]
                )
                matches.append((match.term, weight))
        return tuple(matches)


def max_edit_distance(term: str) -> int:
    """Return a term's edit limit; 0 for short terms, which are too close to ordinary words."""
    return sum(len(term) >= length for length in EDIT_LENGTH_THRESHOLDS)


def extract_words(token: str) -> list[str]:
    """Extract the words from a lowercase token, normalising leetspeak."""
    if token.isalpha():
        return [token]
    return [
        word.translate(LEETSPEAK_TABLE)
        for word in WORD_PATTERN.findall(token)
        if not word.isdigit()
    ]


def split_texts(_: None, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Split each text into words in the same way as :class:`EvidenceExtractor`."""
    for texts in batches:
        tokens = ((text.as_py() or "").lower().split() for text in texts)
        words = [
            [word for token in text for word in extract_words(token)] for text in tokens
        ]
        yield pa.array(words, pa.list_(pa.string()))


def match_words(lexicon: Lexicon, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield the edit distance from each word to its closest term, or null if none matches."""
    automaton = LevenshteinAutomaton(lexicon.weights)
    for words in batches:
        matches = map(automaton.closest, words.to_pylist())
        yield pa.array([match and match.edits for match in matches], pa.int32())


def read_texts(lexicon: Lexicon, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Extract the evidence of abusive language from each text."""
    extractor = EvidenceExtractor(lexicon)
    for texts in batches:
        yield pa.array(
            [extractor.evidence(text.as_py()) for text in texts], EVIDENCE_TYPE
        )


def _context_weights(tokens: list[str], pos: int) -> tuple[float, float]:
    """Return the author attribution weight and second-person multiplier for the term at ``pos``."""
    before = [
        token.strip(PUNCTUATION) for token in tokens[max(0, pos - CONTEXT_TOKENS) : pos]
    ]
    after = [
        token.strip(PUNCTUATION) for token in tokens[pos : pos + CONTEXT_TOKENS + 1]
    ]
    attribution = 1.0
    if _is_quoted(before, after):
        attribution = QUOTED_SHARE
    elif not REPORTED_SPEECH_WORDS.isdisjoint(before[-REPORT_TOKENS:]):
        attribution = REPORTED_SHARE
    return attribution, (
        1.0 if SECOND_PERSON_WORDS.isdisjoint(before + after) else SECOND_PERSON_FACTOR
    )


def _is_quoted(before: list[str], after: list[str]) -> bool:
    """Return whether a quotation is open at the first token of ``after`` and closes in ``after``."""
    is_open = False
    for token in before:
        is_open |= token.startswith(OPENING_QUOTES)
        is_open &= not token.endswith(CLOSING_QUOTES)
    has_closing_quote = any(token.endswith(CLOSING_QUOTES) for token in after)
    return has_closing_quote and (is_open or after[0].startswith(OPENING_QUOTES))
