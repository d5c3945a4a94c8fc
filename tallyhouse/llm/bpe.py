"""Vectorised byte-pair encoding (BPE) and decoding.

The symbols of many words are stored in one flat array. Each round looks up the rank of adjacent
pairs by binary search over the sorted pair keys, and merges the lowest-ranked pair of every word at
once. In very long words, pairs too far apart to affect each other merge in the same round.
Only normalisation and pre-tokenisation are delegated to the ``tokenizers`` library, because the ids
depend on its version of the Unicode tables.

All functions treat null text as empty (no ids) and process each row independently, regardless of
its id. Other columns pass through unless an output column has the same name, and empty input
returns no rows. Each text is encoded whole, whatever its length, so it must fit in a task's memory.
"""

import json
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.corpus import valid_utf8_text, with_struct_fields
from tallyhouse.llm.ragged import (
    Ragged,
    find_sorted,
    group_offsets,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from tallyhouse.llm.tasks import PerWorker, apply_kernel, struct_array
from tallyhouse.llm.tokenising import (
    TextEncoder,
    supports_splitting,
    read_tokenizer_json,
)

_NO_MERGE = np.iinfo(np.int32).max
# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTE_MAP = dict(
    enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}), 0x100)
)


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenise ``text`` into an ``ids`` column. Special tokens are recognised but not inserted."""
    codec = _load_codec(docs, tokenizer_path)
    ids = apply_kernel(
        lambda texts: codec.get().encode(texts), valid_utf8_text(), "array<int>"
    )
    return docs.withColumn("ids", ids)


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, skipping null and unknown ids."""
    codec = _load_codec(df, tokenizer_path)
    ids = F.coalesce(F.array_compact("ids"), F.array())
    return df.withColumn(
        "decoded", apply_kernel(lambda x: codec.get().decode(x), ids, "string")
    )


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``ids`` and ``decoded`` as ``encode`` and ``decode`` would, in a single pass."""
    codec = _load_codec(docs, tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = codec.get().encode(texts)
        return struct_array(ids=ids, decoded=codec.get().decode(ids))

    result = apply_kernel(
        encode_and_decode, valid_utf8_text(), "ids array<int>, decoded string"
    )
    return with_struct_fields(docs, result)


class MergeTable:
    """A vocabulary's merge rules, indexed by sorted pair keys."""

    def __init__(self, rules: np.ndarray) -> None:
        """Build the table from one (left id, right id, merged id) row per rule, in rank order."""
        left, right, self._merged = rules.T
        keys = _pair_keys(left, right)
        order = np.argsort(keys, kind="stable")
        self._keys = keys[order]
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)
        # If no merge can enable a lower-ranked one, all occurrences of a pair can merge at once.
        ranks = np.arange(len(rules))
        creation_ranks = np.full(rules.max(initial=0) + 1, -1)
        np.maximum.at(creation_ranks, self._merged, ranks)
        self._all_places = bool(
            (np.maximum(creation_ranks[left], creation_ranks[right]) < ranks).all()
        )
        token_lengths = [1] * len(creation_ranks)
        for left_id, right_id, merged_id in rules.tolist():
            token_lengths[merged_id] = max(
                token_lengths[merged_id],
                token_lengths[left_id] + token_lengths[right_id],
            )
        self._longest_token = max(token_lengths)

    def apply(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge until no rule applies. ``word_ids`` maps symbols to words and must be ascending."""
        symbols = symbols.copy()
        ranks = self._rank(symbols, word_ids, np.arange(len(symbols)))
        finished = [(symbols[:0], word_ids[:0])]
        while len(symbols):
            offsets = group_offsets(word_ids)
            lengths = np.diff(offsets)
            min_ranks = np.repeat(np.minimum.reduceat(ranks, offsets[:-1]), lengths)
            is_active = min_ranks != _NO_MERGE
            finished.append((symbols[~is_active], word_ids[~is_active]))
            should_merge = is_active & (ranks == min_ranks)
            if self._all_places and lengths.max() > 3 * self._longest_token:
                should_merge |= self._unrivalled(ranks)
            positions = self._without_overlaps(np.flatnonzero(should_merge), word_ids)
            symbols[positions] = self._merged[ranks[positions]]
            ranks[positions], is_active[positions + 1] = -1, False
            symbols = symbols[is_active]
            word_ids = word_ids[is_active]
            ranks = ranks[is_active]
            merged = np.flatnonzero(ranks < 0)
            stale_positions = np.concatenate([merged, merged[merged > 0] - 1])
            ranks[stale_positions] = self._rank(symbols, word_ids, stale_positions)
        symbols, word_ids = map(np.concatenate, zip(*finished))
        order = np.argsort(word_ids, kind="stable")
        return symbols[order], word_ids[order]

    def _rank(
        self, symbols: np.ndarray, word_ids: np.ndarray, places: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each index in ``places``."""
        next_positions = np.minimum(places + 1, len(symbols) - 1)
        ranks = self._ranks[
            find_sorted(
                self._keys, _pair_keys(symbols[places], symbols[next_positions])
            )
        ]
        return np.where(
            (next_positions > places) & (word_ids[next_positions] == word_ids[places]),
            ranks,
            _NO_MERGE,
        )

    def _unrivalled(self, ranks: np.ndarray) -> np.ndarray:
        """Return a mask of pairs guaranteed to merge, regardless of other merges in their word.

        Only a token built from a lower-ranked pair could consume their symbols first. With blocks
        the size of the longest token, no such token can reach a pair that has the lowest rank in
        its own block and both adjacent blocks.
        """
        block_size = self._longest_token
        block_mins = np.pad(
            np.minimum.reduceat(ranks, np.arange(0, len(ranks), block_size)), 1, "edge"
        )
        window_mins = np.repeat(
            np.minimum.reduce([block_mins[:-2], block_mins[1:-1], block_mins[2:]]),
            block_size,
        )
        padded = np.pad(ranks, 1, constant_values=_NO_MERGE)
        return (
            (ranks == window_mins[: len(ranks)])
            & (ranks < padded[:-2])
            & (ranks < padded[2:])
        )

    def _without_overlaps(self, places: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Select non-overlapping merges left to right, so ``aaaaa`` merges at every other index."""
        if not self._all_places:
            return places[group_offsets(word_ids[places])[:-1]]
        run_offsets = group_offsets(places - np.arange(len(places)))
        return places[
            (places - np.repeat(places[run_offsets[:-1]], np.diff(run_offsets))) % 2
            == 0
        ]


class Codec:
    """Byte-level BPE encoder and decoder, with an optional end-of-word suffix."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        model = config["model"]
        vocabulary = model["vocab"]
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        rules = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self._merges = MergeTable(np.array(rules, np.int32).reshape(-1, 3))
        alphabet = [chr(code) for code in range(max(_NON_PRINTABLE_BYTE_MAP) + 1)]
        self._inner, self._final = (
            np.array([vocabulary.get(char + suffix, -1) for char in alphabet], np.int32)
            for suffix in ("", model["end_of_word_suffix"] or "")
        )

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        empty_model = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        preprocessor = Tokenizer.from_str(json.dumps(config | empty_model))
        self._normalise = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str
        self._encoder = TextEncoder(supports_splitting(config), self._encode_fragments)

        self._decodes_bytes = config["decoder"] is not None
        to_bytes = _token_to_bytes if self._decodes_bytes else str.encode
        bytes_by_id = {
            token_id: to_bytes(token) for token, token_id in vocabulary.items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        self._spellings = pa.array(
            map(bytes_by_id.get, range(max(bytes_by_id) + 2)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text."""
        return self._encoder.encode(texts).to_lists()

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each id list to text, joining tokens with spaces if no decoder is configured."""
        values, offsets = Ragged.from_arrow(ids)
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((values < 0) | (values > unknown_id), unknown_id, values)
        )
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(tokens.is_valid())[offsets],
            )
        token_lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), tokens)
        joined = pc.binary_join(token_lists, b"" if self._decodes_bytes else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_fragments(self, fragments: pa.Array) -> Ragged:
        fragment_words = [self._words(fragment) for fragment in fragments.to_pylist()]
        words = list(chain.from_iterable(fragment_words))
        added_tokens = {
            index: word for index, word in enumerate(words) if isinstance(word, int)
        }
        for index in added_tokens:
            words[index] = "?"
        offsets = lengths_to_offsets([*map(len, words)])
        char_codes = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        symbols = self._inner[char_codes]
        symbols[offsets[1:] - 1] = self._final[char_codes[offsets[1:] - 1]]
        symbols[offsets[list(added_tokens)]] = list(added_tokens.values())
        in_vocab = symbols >= 0
        ids, word_ids = self._merges.apply(
            symbols[in_vocab], offsets_to_row_indices(offsets)[in_vocab]
        )
        return Ragged(
            ids,
            np.searchsorted(word_ids, lengths_to_offsets([*map(len, fragment_words)])),
        )

    def _words(self, fragment: str) -> list[str | int]:
        """Pre-tokenise a fragment into byte-level words, replacing added tokens with their ids."""
        words: list[str | int] = []
        for part in self._added_pattern.split(fragment):
            if part in self._added:
                words.append(self._added[part])
            else:
                words += [word for word, _ in self._split(self._normalise(part))]
        return words


def _load_codec(df: DataFrame, tokenizer_path: str) -> PerWorker[Codec]:
    tokenizer_json = read_tokenizer_json(tokenizer_path)
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_model_options = [
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "ignore_merges",
    ]
    unsupported_token_options = ["lstrip", "rstrip", "single_word", "normalized"]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1].get("type")
        != "ByteLevel"
        or (config["decoder"] or {}).get("type") not in (None, "ByteLevel")
        or any(map(model.get, unsupported_model_options))
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE vocabulary")
    return PerWorker(df.sparkSession, Codec, tokenizer_json)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_NON_PRINTABLE_BYTE_MAP).encode("latin-1", errors="replace")
