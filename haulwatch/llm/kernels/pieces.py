"""Backtracking byte-pair encoding (BPE) and decoding for SentencePiece vocabularies.

BPE repeatedly merges the highest-scoring adjacent pair. The result is the only sequence of pieces
in which every adjacent pair is reproduced when its characters are re-encoded. That sequence is
found from left to right: take the longest piece that is compatible with the previous one, and
backtrack if there is none. A position that the search has backtracked from is never revisited, so
the running time is linear in the length of the text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa

from haulwatch.llm.kernels.memo import MemoCache

SPACE = "▁"
# This byte never occurs in UTF-8, so no piece can span it.
WORD_END = b"\xff"
# Each invalid UTF-8 byte decodes to its own replacement character.
INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)
NO_MERGE = float("-inf")
# An encoder's cache of words and their ids is cleared when it exceeds this size.
MAX_KNOWN_BYTES = 16 * 2**20
EMPTY_WORD_CACHE = (pa.array([], pa.large_binary()), pa.array([], pa.list_(pa.int32())))


@dataclass(frozen=True)
class Vocabulary:
    """A BPE model with byte fallback.

    Attributes:
        pieces: The text of each id, with plain spaces; empty for bytes and special ids.
        scores: The score of each id; higher ones are merged first.
        byte_ids: The fallback id of each byte, for out-of-vocabulary characters.
        surfaces: The bytes that each id decodes to; empty for BOS and EOS control tokens.
    """

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    byte_ids: tuple[int, ...]
    surfaces: tuple[bytes, ...]


class Encoder:
    """Encodes texts as token ids. A UTF-8 byte that starts no piece becomes a byte token."""

    def __init__(self, vocabulary: Vocabulary):
        ids = {
            piece.encode(): piece_id
            for piece_id, piece in enumerate(vocabulary.pieces)
            if piece
        }
        self._pieces = vocabulary.pieces
        self._scores = dict(zip(vocabulary.pieces, vocabulary.scores))
        self._lengths = np.array(
            [len(surface) for surface in vocabulary.surfaces], np.int32
        )
        self._word_end = vocabulary.byte_ids[ord(WORD_END)]
        self._of_byte = np.array(
            [
                ids.get(bytes([byte]), byte_id)
                for byte, byte_id in enumerate(vocabulary.byte_ids)
            ],
            np.int32,
        )
        self._automaton = ahocorasick.Automaton()
        self._shorter: list[int | None] = [None] * len(vocabulary.pieces)
        for piece, piece_id in ids.items():
            if len(piece) > 1:
                self._automaton.add_word(piece.decode("latin-1"), piece_id)
                prefixes = (piece[:length] for length in range(len(piece) - 1, 0, -1))
                self._shorter[piece_id] = next(
                    (ids[prefix] for prefix in prefixes if prefix in ids), None
                )
        self._automaton.make_automaton()
        self._compatible = MemoCache(self._merges_back)
        self._known = EMPTY_WORD_CACHE

    def encode(self, texts: Sequence[str | None]) -> pa.ListArray:
        """Return each text's ids. No piece spans two words, so only uncached words are encoded."""
        words, text_offsets = _split_words(texts)
        cached_words, ids = self._known
        indexed = pa.concat_arrays([cached_words, words]).dictionary_encode()
        ids = pa.concat_arrays(
            [ids, self._encode_words(indexed.dictionary[len(cached_words) :])]
        )
        is_full = indexed.dictionary.nbytes + ids.nbytes > MAX_KNOWN_BYTES
        self._known = EMPTY_WORD_CACHE if is_full else (indexed.dictionary, ids)
        ids_by_word = ids.take(indexed.indices[len(cached_words) :])
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(text_offsets), ids_by_word.values
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return each word's ids, using a single search over the concatenated words."""
        data = WORD_END.join([b"", *words.to_numpy(zero_copy_only=False), b""])
        ids = np.array(self._search(memoryview(self._longest_pieces(data))), np.int32)
        ends = np.flatnonzero(ids == self._word_end)
        return pa.ListArray.from_arrays(
            ends - np.arange(len(ends)), np.delete(ids, ends)
        )

    def _longest_pieces(self, data: bytes) -> np.ndarray:
        """Return the id of the longest piece that starts at each position."""
        matches = chain.from_iterable(self._automaton.iter(data.decode("latin-1")))
        ends, piece_ids = np.fromiter(matches, np.int32).reshape(-1, 2).T
        starts = ends - self._lengths[piece_ids] + 1
        max_ends = np.zeros(len(data), np.int32)
        np.maximum.at(max_ends, starts, ends)
        is_longest = max_ends[starts] == ends
        longest = self._of_byte[np.frombuffer(data, np.uint8)]
        longest[starts[is_longest]] = piece_ids[is_longest]
        return longest

    def _search(self, longest: Sequence[int]) -> list[int]:
        lengths = self._lengths.tolist()
        prefix_ids = self._shorter
        compatible = self._compatible
        num_bytes, vocab_size = len(longest), len(lengths)
        failed = bytearray(num_bytes // 8 + 1)
        ids = [self._word_end]
        position = 0
        piece_id = longest[0]
        while True:
            end = position + lengths[piece_id]
            if (
                compatible[ids[-1] * vocab_size + piece_id]
                and not failed[end >> 3] >> (end & 7) & 1
            ):
                ids.append(piece_id)
                if end == num_bytes:
                    return ids[1:]
                position, piece_id = end, longest[end]
            elif (piece_id := prefix_ids[piece_id]) is None:
                failed[position >> 3] |= 1 << (position & 7)
                piece_id = ids.pop()
                position -= lengths[piece_id]

    def _merges_back(self, pair_key: int) -> bool:
        """Return whether re-encoding two pieces reproduces them. Byte tokens are ignored."""
        pieces = [
            self._pieces[piece_id] for piece_id in divmod(pair_key, len(self._pieces))
        ]
        get_score = self._scores.get
        symbols = list("".join(pieces))
        while len(symbols) > 1:
            scores = [
                get_score(left + right, NO_MERGE) for left, right in pairwise(symbols)
            ]
            if (best_score := max(scores)) == NO_MERGE:
                break
            i = scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols == [piece for piece in pieces if piece]


class Decoder:
    """Decodes token ids into texts."""

    def __init__(self, vocabulary: Vocabulary):
        self._surfaces = np.array(vocabulary.surfaces, dtype=object)
        self._is_mark = np.array([not surface for surface in vocabulary.surfaces])
        self._opens_word = [piece.startswith(" ") for piece in vocabulary.pieces]

    def decode(self, ids: np.ndarray) -> str:
        """Decode ids, removing the leading space added by encoding. Skips out-of-range ids."""
        ids = ids[(ids >= 0) & (ids < len(self._surfaces))]
        is_control = self._is_mark[ids]
        # Bytes on opposite sides of a control token must not combine into one character.
        segments = (
            np.split(ids, np.flatnonzero(is_control)) if is_control.any() else [ids]
        )
        text = "".join(
            _decode_utf8(b"".join(self._surfaces[segment].tolist()))
            for segment in segments
        )
        return text[1:] if text and self._opens_word[ids[is_control.argmin()]] else text

    def decode_lists(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids. Null lists are treated as empty, and null ids are skipped."""
        id_arrays = (
            ids.values.drop_null().to_numpy() for ids in id_lists.fill_null([])
        )
        return pa.array(list(map(self.decode, id_arrays)), pa.string())


def encode_texts(
    vocabulary: Vocabulary, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    """Encode batches of texts."""
    encoder = _get_cached_encoder(vocabulary)
    for texts in batches:
        yield encoder.encode(texts.to_pylist())


def decode_ids(
    vocabulary: Vocabulary, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    """Decode batches of id lists."""
    return map(Decoder(vocabulary).decode_lists, batches)


def round_trip_texts(
    vocabulary: Vocabulary, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    """Encode batches of texts as ``ids``, and decode those back to ``text``."""
    decoder = Decoder(vocabulary)
    for ids in encode_texts(vocabulary, batches):
        yield pa.StructArray.from_arrays(
            [ids, decoder.decode_lists(ids)], ["ids", "text"]
        )


@lru_cache(maxsize=1)
def _get_cached_encoder(vocabulary: Vocabulary) -> Encoder:
    """Return one encoder per worker, so that tasks share its word and pair caches."""
    return Encoder(vocabulary)


def _split_words(texts: Sequence[str | None]) -> tuple[pa.Array, np.ndarray]:
    """Return all words with their leading spaces, and each text's offset into the word array."""
    encoded = [
        f" {text}".replace(SPACE, " ").encode() if text else b"" for text in texts
    ]
    data = b"".join(encoded)
    text_bounds = np.cumsum([0, *map(len, encoded)])
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_bounds] = True
    word_bounds = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_bounds), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(word_bounds) - 1, buffers)
    return words, word_bounds.searchsorted(text_bounds)


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            INVALID_BYTE_REPLACEMENTS
        )
