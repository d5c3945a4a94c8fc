"""The distributed part of a probabilistic suffix tree.

A branch is the subtree rooted at a context one token longer than a trunk state. All tokens that
follow that context are sent to the same shard, so each shard can build and query its branches
independently. Words are represented by the integer IDs assigned in the trunk's pages.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.blobs import pack, pack_slices, unpack
from tallyhouse.llm.ragged import (
    find_sorted,
    group_offsets,
    factorize_keys,
    lengths_to_offsets,
    offsets_to_row_indices,
    lag_values,
    concat_ranges,
    row_sums,
)

# NO_WORD marks out-of-vocabulary words and positions outside the context window.
NO_WORD, START, FIRST_WORD = range(3)

# An odd multiplier with well-distributed bits: 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)


class Portion(NamedTuple):
    """A batch of texts, with tokens dictionary-encoded as ``codes`` into (word, trunk state) pairs.

    Attributes:
        counts: Per depth, each pair's training count in its suffix of that length, if it has one.
    """

    doc_ids: np.ndarray
    lacks_id: np.ndarray
    is_training: np.ndarray
    lengths: np.ndarray
    codes: np.ndarray
    words: np.ndarray
    states: np.ndarray
    counts: list[np.ndarray]

    @classmethod
    def unpack(cls, texts: bytes, pairs: bytes) -> "Portion":
        words, root_counts, run_lengths, states, *deeper_counts = unpack(pairs)
        counts = [np.repeat(root_counts, run_lengths), *deeper_counts]
        return cls(*unpack(texts), np.repeat(words, run_lengths), states, counts)


class Events(NamedTuple):
    """Tokens routed from the trunk to a shard; payload ``i`` spans ``offsets[i]:offsets[i + 1]``.

    Attributes:
        gaps: Delta-encoded index of each token's text within its portion.
        states: Each token's longest matching trunk state.
        chances: Each token's probability in that state.
        left_out: The corresponding leave-one-out probability; 0 for non-training tokens.
        older: Row ``d`` holds the word ``d + 1`` tokens before that state.
    """

    offsets: np.ndarray
    gaps: np.ndarray
    words: np.ndarray
    states: np.ndarray
    chances: np.ndarray
    left_out: np.ndarray
    older: list[np.ndarray]

    @classmethod
    def unpack(cls, payloads: list[bytes]) -> "Events":
        unpacked = [*map(unpack, payloads)]
        row_deltas, words, states, probs, loo_probs, *history = map(
            np.concatenate, zip(*unpacked)
        )
        offsets = lengths_to_offsets([len(columns[0]) for columns in unpacked])
        return cls(
            offsets,
            row_deltas,
            words,
            states,
            from_bits(probs),
            from_bits(loo_probs),
            history,
        )

    def sums_by_text(self, gains: np.ndarray) -> Iterator[bytes]:
        """For each payload, sum gains by text and pack the nonzero sums with their row deltas."""
        for span in map(slice, self.offsets, self.offsets[1:]):
            sums = np.bincount(np.cumsum(self.gaps[span]), gains[span])
            rows = np.flatnonzero(sums)
            yield pack(np.diff(rows, prepend=0), to_bits(sums[rows]))


class Level(NamedTuple):
    """A shard's states at a given depth below the trunk.

    Attributes:
        contexts: Sorted composite keys of each state's (suffix, earliest word).
        pairs: Sorted composite keys of (state, next word).
        counts: Number of occurrences of each pair.
        totals: Number of tokens that follow each state.
        types: Number of distinct words that follow each state.
    """

    contexts: np.ndarray
    pairs: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    types: np.ndarray


class Branches(NamedTuple):
    """A shard's retained states. Composite keys are encoded as ``state * width + word``."""

    width: int
    levels: list[Level]

    @classmethod
    def grow(
        cls, events: Events, min_count: int, min_divergence: float, discount: float
    ) -> tuple["Branches", np.ndarray]:
        """Build branches level by level from training tokens; also return all tokens' ``gains``."""
        width = int(max(words.max() for words in (events.words, *events.older))) + 1
        active, states = np.arange(len(events.words)), events.states
        probs, parent_loo_probs, is_training = (
            events.chances,
            events.left_out,
            events.left_out > 0,
        )
        levels, keep_masks, matches = [], [], []
        for context_words in events.older:
            contexts, states, totals = _count_by_key(
                states * width + context_words[active], is_training
            )
            is_eligible = (totals >= min_count) & (contexts % width != NO_WORD)
            selected = np.flatnonzero(is_eligible[states])
            active, probs, parent_loo_probs, is_training = (
                x[selected] for x in (active, probs, parent_loo_probs, is_training)
            )
            states = _ranks(is_eligible)[states[selected]]
            contexts = contexts[is_eligible]
            totals = totals[is_eligible]

            pairs, pair_indices, counts = _count_by_key(
                states * width + events.words[active], is_training
            )
            count = counts[pair_indices]
            pairs = pairs[counts > 0]
            counts = counts[counts > 0]
            types = np.bincount(pairs // width)
            total = totals[states]
            backoff_mass = discount * types[states]
            probs = (np.maximum(count - discount, 0) + backoff_mass * probs) / total
            backoff_mass -= discount * (count == 1)
            loo_probs = (
                np.maximum(count - 1 - discount, 0) + backoff_mass * parent_loo_probs
            ) / (total - 1)
            ratios = np.divide(
                loo_probs, parent_loo_probs, out=np.ones(len(active)), where=is_training
            )
            levels.append(Level(contexts, pairs, counts, totals, types))
            keep_masks.append(
                np.bincount(states, np.log(ratios)) >= min_divergence * totals
            )
            matches.append((active, states, probs))
            parent_loo_probs = loo_probs

        for depth in range(len(keep_masks) - 1, 0, -1):
            keep_masks[depth - 1][
                levels[depth].contexts[keep_masks[depth]] // width
            ] = True
        final_probs = events.chances.copy()
        for keep_mask, (active, states, probs) in zip(keep_masks, matches):
            is_retained = keep_mask[states]
            final_probs[active[is_retained]] = probs[is_retained]
        return cls(width, levels)._pruned(keep_masks), np.log10(
            final_probs / events.chances
        )

    @classmethod
    def unpack(cls, data: bytes) -> "Branches":
        (width,), *arrays = unpack(data)
        levels = []
        for start in range(0, len(arrays), 5):
            suffix_deltas, context_words, types, words, counts = arrays[
                start : start + 5
            ]
            offsets = lengths_to_offsets(types)
            keys = (
                np.cumsum(suffix_deltas) * width + context_words,
                offsets_to_row_indices(offsets) * width + words,
            )
            levels.append(
                Level(*keys, counts, row_sums(counts, offsets, np.int64), types)
            )
        return cls(int(width), levels)

    def pack(self) -> bytes:
        arrays = [np.array([self.width])]
        for contexts, pairs, counts, _, types in self.levels:
            suffixes, context_words = np.divmod(contexts, self.width)
            arrays += [
                np.diff(suffixes, prepend=0),
                context_words,
                types,
                pairs % self.width,
                counts,
            ]
        return pack(*arrays)

    @property
    def size(self) -> int:
        return sum(len(level.contexts) for level in self.levels)

    @property
    def stems(self) -> np.ndarray:
        """The trunk states that are parents of these branches."""
        return np.unique(self.levels[0].contexts // self.width)

    def gains(self, events: Events, discount: float) -> np.ndarray:
        """Return each token's log10 probability gain over the trunk at its longest matching state."""
        columns = events.words, *events.older
        words, *history = (np.where(x < self.width, x, NO_WORD) for x in columns)
        active = np.arange(len(words))
        states = events.states
        probs = events.chances.copy()
        for level, context_words in zip(self.levels, history):
            states = _find_in_key_order(
                level.contexts, states * self.width + context_words[active]
            )
            active = active[states >= 0]
            states = states[states >= 0]
            pair_indices = _find_in_key_order(
                level.pairs, states * self.width + words[active]
            )
            discounted_counts = np.maximum(
                level.counts[pair_indices] * (pair_indices >= 0) - discount, 0
            )
            backoff_mass = discount * level.types[states]
            probs[active] = (
                discounted_counts + backoff_mass * probs[active]
            ) / level.totals[states]
        return np.log10(probs / events.chances)

    def _pruned(self, keep_masks: list[np.ndarray]) -> "Branches":
        """Filter each level by its mask. The suffixes of retained states must also be retained."""
        width, levels = self.width, []
        for depth, (level, keep_mask) in enumerate(zip(self.levels, keep_masks)):
            suffixes, context_words = np.divmod(level.contexts[keep_mask], width)
            if depth:
                suffixes = _ranks(keep_masks[depth - 1])[suffixes]
            pair_mask = np.repeat(keep_mask, level.types)
            types = level.types[keep_mask]
            pairs = (
                offsets_to_row_indices(lengths_to_offsets(types)) * width
                + level.pairs[pair_mask] % width
            )
            stats = level.counts[pair_mask], level.totals[keep_mask], types
            levels.append(Level(suffixes * width + context_words, pairs, *stats))
        return Branches(width, levels)


def partition_events(
    portion: Portion,
    probabilities: list[np.ndarray],
    depths: np.ndarray,
    max_depth: int,
    shards: range,
    range_size: int = 1,
) -> Iterator[tuple[int, bytes]]:
    """Yield a portion's packed ``Events`` for the given subset of ``shards.stop`` shards.

    ``probabilities`` holds the regular and leave-one-out probabilities of the portion's pairs.
    ``depths`` holds the context length of each trunk state. If ``range_size`` is greater than 1,
    each payload covers that many shards and includes each token's shard ID as its last column.
    """
    lengths = portion.lengths
    codes = portion.codes
    offsets = lengths_to_offsets(portion.lengths)
    downcast = (
        x.astype(np.min_scalar_type(x.max())) for x in (portion.words, portion.states)
    )
    (words, states), rows = (x[codes] for x in downcast), offsets_to_row_indices(
        offsets
    )
    padding = np.tile([*[NO_WORD] * max_depth, START], len(lengths))
    padded = np.insert(words, np.repeat(offsets[:-1], max_depth + 1), padding)
    positions = concat_ranges(
        lengths_to_offsets(lengths + max_depth + 1)[1:] - lengths - 1, lengths
    )
    positions -= depths[states]
    context_words = padded[positions]
    hashes = (
        context_words.astype(np.uint32) * _HASH_MULTIPLIER + states.astype(np.uint32)
    ) * _HASH_MULTIPLIER
    shard_ids = (hashes * np.uint64(shards.stop) >> 32).astype(
        np.min_scalar_type(shards.stop)
    )
    selected = np.flatnonzero(shard_ids % shards.step == shards.start)
    selected = selected[
        (context_words[selected] != NO_WORD) & (depths[states[selected]] < max_depth)
    ]

    # Gather columns in text order to reduce cache misses, then sort by destination.
    positions, remaining_depth, pairs = (
        positions[selected],
        max_depth - depths[states[selected]],
        codes[selected],
    )
    history = [
        np.where(lag < remaining_depth, padded[positions - lag], NO_WORD)
        for lag in range(max_depth)
    ]
    probs, loo_probs = (to_bits(values)[pairs] for values in probabilities)
    columns = [
        words[selected],
        states[selected],
        probs,
        loo_probs * portion.is_training[rows[selected]],
        *history,
    ]
    if range_size > 1:
        columns.append(shard_ids[selected])
    return pack_by_destination(
        shard_ids[selected] // range_size, rows[selected], columns
    )


def pack_by_destination(
    destinations: np.ndarray, rows: np.ndarray, columns: list[np.ndarray]
) -> Iterator[tuple[int, bytes]]:
    """Pack delta-encoded ``rows`` and their columns per destination. ``rows`` must be ascending."""
    order = np.argsort(destinations, kind="stable")
    destinations = destinations[order]
    rows = rows[order]
    offsets = group_offsets(destinations)
    payloads = pack_slices(
        [rows - lag_values(rows, offsets), *(x[order] for x in columns)], offsets
    )
    return zip(destinations[offsets[:-1]].tolist(), payloads)


def to_bits(values: np.ndarray) -> np.ndarray:
    """Cast values to float32 and reinterpret them as uint32 for packing."""
    return values.astype(np.float32).view(np.uint32)


def from_bits(bits: np.ndarray) -> np.ndarray:
    """Decode the output of ``to_bits`` to float64."""
    return bits.astype(np.uint32).view(np.float32).astype(np.float64)


def _count_by_key(
    keys: np.ndarray, is_training: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique keys, the inverse indices and the training count per key."""
    unique_keys, inverse = factorize_keys(keys)
    return (
        unique_keys,
        inverse,
        np.bincount(inverse[is_training], minlength=len(unique_keys)),
    )


def _ranks(keep_mask: np.ndarray) -> np.ndarray:
    return np.cumsum(keep_mask) - 1


def _find_in_key_order(sorted_keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Like ``find_sorted``, but look up queries in sorted order to reduce cache misses."""
    order = np.argsort(queries)
    indices = np.empty(len(queries), np.int64)
    indices[order] = find_sorted(sorted_keys, queries[order])
    return indices
