"""Vectorised word splitting and hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.ragged import Ragged

WHITESPACE = b" \t\n\v\f\r"

_IS_WORD_BYTE = bytes(byte not in WHITESPACE for byte in range(256))
# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Spans(NamedTuple):
    """Index ranges into a flat array; the spans of text ``i`` are ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def find_runs(classes: np.ndarray, text_offsets: np.ndarray) -> Spans:
    """Find the maximal runs of a single class within each text, excluding class 0."""
    is_boundary = np.ones(len(classes) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    nonzero_runs = np.flatnonzero(classes[boundaries[:-1]] != 0)
    starts = boundaries[nonzero_runs]
    return Spans(
        starts, boundaries[nonzero_runs + 1], np.searchsorted(starts, text_offsets)
    )


def split_lowercase_words(texts: pa.Array) -> tuple[np.ndarray, Spans]:
    """Return the ASCII-lowercased text bytes and their word spans, split on ASCII whitespace."""
    data, offsets = Ragged.from_arrow(pc.ascii_lower(texts))
    return data, find_runs(translate(data, _IS_WORD_BYTE), offsets)


def distinct(data: np.ndarray, spans: Spans) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode the spans, returning the distinct binary values and each span's index."""
    boundaries = np.append(np.column_stack([spans.starts, spans.ends]), len(data))
    with_gaps = Ragged(data, boundaries).to_binary()
    encoded = with_gaps.take(np.arange(0, len(with_gaps), 2)).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def hashes(data: np.ndarray, spans: Spans) -> np.ndarray:
    """Return a 64-bit hash of each span's content."""
    dictionary, indices = distinct(data, spans)
    digests = map(xxh3_64_intdigest, dictionary.to_numpy(zero_copy_only=False))
    return np.fromiter(digests, np.uint64, len(dictionary))[indices]


def extend_hash(prefix_hashes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Update each sequence hash with one appended symbol."""
    return (
        (prefix_hashes ^ (prefix_hashes >> np.uint64(29))) * _HASH_MULTIPLIER + symbols
    ) * _HASH_MULTIPLIER
