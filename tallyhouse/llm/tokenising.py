"""Tokenise text with a ``tokenizers`` JSON file, encoding each distinct fragment only once.

A corpus mostly consists of repeated words, so texts are split at boundaries that no token can span,
and each worker caches the token ids of the fragments it has seen.
"""

import json
import os
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyhouse.llm.ragged import Ragged, lengths_to_offsets
from tallyhouse.llm.tasks import PerWorker
from tallyhouse.llm.words import translate

# Vocabularies used by the entry points: BPE with end-of-word markers, byte-level and SentencePiece.
WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

# Split pattern for word-level vocabularies: contractions, letters, one digit, or other symbols.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Preprocessing steps that never read across a fragment boundary, with the settings this requires.
_LOCAL_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_BYTES = {"type": "ByteLevel", "add_prefix_space": False}
_SPLITTERS = [
    {**_BYTES, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]

# Text is split between two bytes whose bitmasks overlap: a word followed by a space or a
# newline (1), or a letter followed by common punctuation (2).
_CUT_BEFORE = dict.fromkeys(" \n", 1) | dict.fromkeys('.,:;!?"()#$%&*/=', 2)
_SPACE_ENDINGS = {
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
}
_LEFT = bytes(
    (byte not in _SPACE_ENDINGS) + 2 * bytes([byte]).isalpha() for byte in range(256)
)
_RIGHT = bytes(_CUT_BEFORE.get(chr(byte), 0) for byte in range(256))

_MEMORY_BYTES = 48 << 20
_FRAGMENTS_PER_CALL = 128


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer's JSON file on the driver; executors do not need access to it."""
    return Path(path).read_text(encoding="utf-8")


class TextEncoder:
    """Text encoder that caches token ids per fragment and only encodes cache misses."""

    def __init__(
        self, can_split: bool, encode_fragments: Callable[[pa.Array], Ragged]
    ) -> None:
        self._may_cut = can_split
        self._encode_fragments = encode_fragments
        self._forget()

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the 32-bit token ids of each text."""
        data, offsets = Ragged.from_arrow(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            is_boundary[1:-1] = is_fragment_boundary(data[:-1], data[1:])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = (
            Ragged(data, boundaries)
            .to_binary()
            .view(pa.large_string())
            .dictionary_encode()
        )
        ids = Ragged.from_arrow(
            self._recall(fragments.dictionary).take(fragments.indices)
        )
        return Ragged(ids.values, ids.offsets[np.searchsorted(boundaries, offsets)])

    def _recall(self, fragments: pa.Array) -> pa.Array:
        if self._fragments.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget()
        input_indices = pc.index_in(self._fragments, fragments).combine_chunks()
        cache_indices = np.full(len(fragments), -1)
        cache_indices[input_indices.drop_null()] = np.flatnonzero(
            input_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._fragments) + np.arange(len(misses))
        if len(misses):
            uncached = fragments.take(misses)
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_fragments(uncached).to_lists()]
            )
            self._fragments = pa.chunked_array([*self._fragments.chunks, uncached])
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._fragments = pa.chunked_array([[]], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))


def load_hf_encoder(spark: SparkSession, tokenizer_path: str) -> PerWorker[TextEncoder]:
    """Load a per-worker ``tokenizers`` encoder that never truncates, pads or adds tokens."""
    return PerWorker(spark, build_encoder, read_tokenizer_json(tokenizer_path))


def build_encoder(definition_json: str, specials_as_text: bool = False) -> TextEncoder:
    """Build an encoder, optionally treating special token strings as ordinary text."""
    tokenizer = Tokenizer.from_str(definition_json)
    definition = json.loads(definition_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = specials_as_text
    can_split = supports_splitting(definition)

    def encode_fragments(fragments: pa.Array) -> Ragged:
        """Concatenate fragments at safe boundaries to save calls, then split the ids by offset."""
        data, bounds = Ragged.from_arrow(fragments)
        texts = fragments.to_numpy(zero_copy_only=False).tolist()
        # Unicode composition can shift the tokenizer's offsets, so encode non-NFC fragments alone.
        can_batch = np.array(
            [can_split and is_normalized("NFC", text) for text in texts], bool
        )
        continues_batch = np.arange(len(fragments)) % _FRAGMENTS_PER_CALL > 0
        continues_batch[1:] &= is_fragment_boundary(
            data[bounds[1:-1] - 1], data[bounds[1:-1]]
        )
        continues_batch[1:] &= can_batch[1:] & can_batch[:-1]
        char_offsets = lengths_to_offsets([*map(len, texts)])
        ids = []
        id_offsets = np.zeros(len(bounds), np.int64)
        for first, stop in pairwise(
            [*np.flatnonzero(~continues_batch).tolist(), len(texts)]
        ):
            encoding = tokenizer.encode(
                "".join(texts[first:stop]), add_special_tokens=False
            )
            if stop > first + 1:
                token_starts = [start for start, _ in encoding.offsets]
                splits = char_offsets[first + 1 : stop] - char_offsets[first]
                id_offsets[first + 1 : stop] = len(ids) + np.searchsorted(
                    token_starts, splits
                )
            ids += encoding.ids
            id_offsets[stop] = len(ids)
        return Ragged(np.array(ids, np.int32), id_offsets)

    return TextEncoder(can_split, encode_fragments)


def is_fragment_boundary(
    bytes_before: np.ndarray, bytes_after: np.ndarray
) -> np.ndarray:
    """Return whether there is a fragment boundary between each pair of adjacent bytes."""
    return translate(bytes_before, _LEFT) & translate(bytes_after, _RIGHT) > 0


def supports_splitting(definition: dict) -> bool:
    """Return whether splitting is known to preserve token ids. If not, texts are encoded whole."""

    def get_steps(stage: str, steps_key: str) -> list[dict]:
        return (
            definition[stage].get(steps_key, [definition[stage]])
            if definition[stage]
            else []
        )

    def matches_any(step: dict, allowed: list[dict]) -> bool:
        return any(settings.items() <= step.items() for settings in allowed)

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        all(
            matches_any(step, _LOCAL_NORMALISERS)
            for step in get_steps("normalizer", "normalizers")
        )
        and any(matches_any(step, _SPLITTERS) for step in pre_tokenizers[:1])
        and all(matches_any(step, [_BYTES]) for step in pre_tokenizers[1:])
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or _CUT_BEFORE.keys() & token["content"]
            for token in definition["added_tokens"]
        )
    )
