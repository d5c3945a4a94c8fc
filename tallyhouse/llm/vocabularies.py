"""A common interface over tokenizer libraries, including the mapping from token id to bytes.

Tokenizer files are read on the driver, so executors do not need access to them.
"""

import json
from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.bpe import MergeTable
from tallyhouse.llm.ragged import Ragged, lengths_to_offsets, offsets_to_row_indices
from tallyhouse.llm.tasks import PerWorker
from tallyhouse.llm.tokenising import (
    TextEncoder,
    supports_splitting,
    build_encoder,
    is_fragment_boundary,
    read_tokenizer_json,
)

# A byte-level vocabulary maps these bytes to the code points of the same value, and all other
# bytes, in order, to code points starting at U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SINGLE_BYTES = [bytes([byte]) for byte in range(256)]
# A fragment the byte-level pattern does not split: Latin-1 letters with an optional leading space.
_PLAIN_WORD = r"\A ?[A-Za-zÀ-ÖØ-öø-ÿ]+\z"
# SentencePiece's marker for a space.
_SPACE_MARK = "\u2581"
_LINES_PER_CALL = 32


class Vocabulary(NamedTuple):
    """A tokenizer that adds a leading space, so the first word is encoded like any other.

    Attributes:
        encode: Encodes an array of texts as an array of token id lists, without special tokens.
        token_bytes: The bytes of each token, indexed by id.
    """

    encode: Callable[[pa.Array], pa.Array]
    token_bytes: pa.Array


def load_byte_level(spark: SparkSession, path: str) -> PerWorker[Vocabulary]:
    """Load a byte-level ``tokenizers`` file, treating special token strings as ordinary text."""
    return PerWorker(spark, _build_byte_level, read_tokenizer_json(path))


def load_sentencepiece(spark: SparkSession, path: str) -> PerWorker[Vocabulary]:
    """Load a SentencePiece model that adds the leading space itself."""
    return PerWorker(spark, _build_sentencepiece, Path(path).read_bytes())


def with_leading_space(texts: pa.Array) -> pa.Array:
    """Prepend a single space to each text."""
    return pc.binary_replace_slice(texts, 0, 0, " ")


def _build_byte_level(definition_json: str) -> Vocabulary:
    encoder = build_encoder(definition_json, specials_as_text=True)
    definition = json.loads(definition_json)
    byte_decoder = dict(enumerate(sorted(set(range(256)) - set(_VISIBLE_BYTES)), 0x100))
    id_to_bytes = {
        token["id"]: token["content"].encode() for token in definition["added_tokens"]
    }
    for token_text, token_id in definition["model"]["vocab"].items():
        if token_id not in id_to_bytes:
            id_to_bytes[token_id] = token_text.translate(byte_decoder).encode("latin-1")
    token_bytes = pa.array(
        [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)]
    )
    if _is_merge_only(definition, {*id_to_bytes.values()}):
        encoder = TextEncoder(
            True, _make_fragment_encoder(definition["model"], token_bytes, encoder)
        )
    return Vocabulary(partial(_encode, encoder), token_bytes)


def _is_merge_only(definition: dict, tokens: set[bytes]) -> bool:
    """Return whether the tokenizer encodes plain words using only byte-level BPE merges."""
    model = definition["model"]
    affix_options = ["continuing_subword_prefix", "end_of_word_suffix"]
    return (
        supports_splitting(definition)
        and definition["normalizer"] is None
        and (definition["pre_tokenizer"]["type"], model.get("type", "BPE"))
        == ("ByteLevel", "BPE")
        and not any(map(model.get, [*affix_options, "dropout", "ignore_merges"]))
        and all(token["special"] for token in definition["added_tokens"])
        and tokens.issuperset(_SINGLE_BYTES)
    )


def _make_fragment_encoder(
    model: dict, token_bytes: pa.Array, fallback_encoder: TextEncoder
) -> Callable[[pa.Array], Ragged]:
    """Return a fragment encoder using vectorised BPE for plain words and a fallback otherwise."""
    vocab = model["vocab"]
    pairs = (
        rule.split(" ") if isinstance(rule, str) else rule for rule in model["merges"]
    )
    rules = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
    merges = MergeTable(np.array(rules, np.int32).reshape(-1, 3))
    byte_ids = pc.index_in(_SINGLE_BYTES, token_bytes).to_numpy()

    def encode_fragments(fragments: pa.Array) -> Ragged:
        is_word = np.array(pc.match_substring_regex(fragments, _PLAIN_WORD))
        data, offsets = Ragged.from_arrow(fragments.filter(is_word))
        ids, word_indices = merges.apply(
            byte_ids[data], offsets_to_row_indices(offsets)
        )
        word_tokens = Ragged(
            ids, np.searchsorted(word_indices, np.arange(len(offsets)))
        )
        fallback_tokens = fallback_encoder.encode(fragments.filter(~is_word))
        words_first = pa.concat_arrays(
            [word_tokens.to_lists(), fallback_tokens.to_lists()]
        )
        return Ragged.from_arrow(
            words_first.take(np.argsort(np.argsort(~is_word, kind="stable")))
        )

    return encode_fragments


def _build_sentencepiece(model: bytes) -> Vocabulary:
    processor = SentencePieceProcessor(model_proto=model)
    pieces = [_piece_bytes(processor, token_id) for token_id in range(len(processor))]
    lengths = np.array([*map(len, pieces)])

    def encode_texts(texts: pa.Array) -> pa.Array:
        return pa.array(map(processor.encode, texts.to_pylist()), pa.list_(pa.int32()))

    def encode_fragments(fragments: pa.Array) -> Ragged:
        """Concatenate fragments with newlines to save calls, then split the ids by offset."""
        normalised = pc.replace_substring(fragments, _SPACE_MARK, " ")
        lines = pc.binary_replace_slice(normalised, 0, 0, "\n")
        texts = lines.to_numpy(zero_copy_only=False)
        starts = range(0, len(lines), _LINES_PER_CALL)
        batches = (
            processor.encode("".join(texts[i : i + _LINES_PER_CALL])) for i in starts
        )
        ids = np.fromiter(
            chain.from_iterable(after_space for _, *after_space in batches), np.int32
        )
        newlines = np.searchsorted(
            lengths_to_offsets(lengths[ids]), Ragged.from_arrow(lines).offsets
        )
        return Ragged(
            np.delete(ids, newlines[:-1]), newlines - np.arange(len(newlines))
        )

    if not _sentencepiece_supports_splitting(processor, pieces):
        return Vocabulary(encode_texts, pa.array(pieces))
    return Vocabulary(
        partial(_encode, TextEncoder(True, encode_fragments)), pa.array(pieces)
    )


def _encode(encoder: TextEncoder, texts: pa.Array) -> pa.Array:
    return encoder.encode(with_leading_space(texts)).to_lists()


def _piece_bytes(processor: SentencePieceProcessor, number: int) -> bytes:
    piece = processor.id_to_piece(number)
    if processor.is_byte(number):
        return bytes([int(piece.strip("<>"), 16)])
    return piece.replace(_SPACE_MARK, " ").encode()


def _sentencepiece_supports_splitting(
    processor: SentencePieceProcessor, pieces: list[bytes]
) -> bool:
    """Return whether splitting preserves token ids. If not, texts are encoded whole.

    No piece may span a fragment boundary or combine a newline with other bytes. The model must not
    normalise or drop characters or spaces, which is checked on the whole Basic Multilingual Plane.
    """
    data, offsets = Ragged.from_arrow(pa.array(pieces))
    boundaries = 1 + np.flatnonzero(is_fragment_boundary(data[:-1], data[1:]))
    bmp_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    probe = f" e\u0301  {bmp_chars.replace(_SPACE_MARK, '')} "
    return (
        bool(np.isin(boundaries, offsets).all())
        and all(piece == b"\n" for piece in pieces if b"\n" in piece)
        and b"".join(pieces[i] for i in processor.encode(probe)) == f" {probe}".encode()
    )
