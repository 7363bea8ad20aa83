"""Converts texts to sets of hashed word shingles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

SHINGLE_SET_TYPE = pa.struct(
    {"size": pa.int32(), "digest": pa.binary(), "shingles": pa.list_(pa.int64())}
)
# Any large odd number: it makes the hash of a shingle depend on the order of its words.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the distinct shingles of a UTF-8 text as 64-bit hashes in ascending order."""
    # On bytes, lower() and split() only handle ASCII letters and whitespace.
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    num_shingles = max(1, len(words) - width + 1)
    shingles = hashes[:num_shingles]
    for offset in range(1, min(width, len(words))):
        shingles = shingles * HASH_MULTIPLIER + hashes[offset : offset + num_shingles]
    shingles = np.sort(shingles.view(np.int64))
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def shingle_texts(
    shape: tuple[int, float], batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    """Yield the ``size``, 128-bit ``digest`` and smallest ``shingles`` of each text's shingle set.

    Args:
        shape: The number of words per shingle, and the minimum fraction of the set to return.
    """
    width, prefix_fraction = shape
    for texts in batches:
        sets = (shingle_set(text.as_py() or b"", width) for text in texts)
        rows = [
            (
                len(shingles),
                xxhash.xxh3_128_digest(shingles),
                shingles[: int(len(shingles) * prefix_fraction) + 2],
            )
            for shingles in sets
        ]
        yield pa.array(rows, SHINGLE_SET_TYPE)
