"""Language-model scoring with a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. Each
token is represented by a 64-bit hash. A state is a context of a few tokens. Every repeated context
is a candidate, and is retained if its next-token distribution diverges from that of its suffix. A
token is scored in the longest retained state that precedes it. Distributions are smoothed by
absolute discounting towards the suffix, with add-one smoothing at the root.

The number of states grows with the corpus, so they stay distributed in *branches* sharded by
context. Contexts too frequent for one shard form the *trunk*, of which only the structure is
broadcast. Trunk counts are sharded by token, so all counts for a token are on one *page*. Shards
skewed by very frequent tokens are salted across several tasks.

Texts are read and tokenised once, in chunks called *portions*. Each portion emits its distinct
(token, state) pairs as requests, which are used both to build the pages and to look up counts in
them. Its tokens are then routed to the branches along with the responses. Trunk and branches follow
the same rules, so scores do not depend on where a state is stored.
"""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallyhouse.llm import suffix_relay
from tallyhouse.llm.blobs import pack, unpack
from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.ragged import (
    Ragged,
    find_sorted,
    group_offsets,
    factorize_keys,
    lengths_to_offsets,
    offsets_to_row_indices,
    lag_values,
    row_sums,
)
from tallyhouse.llm.scratch import moved_to, temporary_table, with_shuffle_cleanup
from tallyhouse.llm.suffix_branches import (
    FIRST_WORD,
    NO_WORD,
    Branches,
    Events,
    Portion,
    partition_events,
    from_bits,
)
from tallyhouse.llm.tasks import Batches, PerWorker, split_text_batches
from tallyhouse.llm.words import distinct, extend_hash, split_lowercase_words
from tallyhouse.operators.changes import union_all
from tallyhouse.session import ScratchTable, materialise, get_shuffle_partitions

_ROOT = 0
_LOW_HALF = 0xFFFFFFFF
_PORTION_BYTES = 4 << 20
_TOKENS_PER_SHARD = 1 << 22
_TOKENS_PER_BRANCH_SHARD = 1 << 19
_PAIRS_PER_MERGE = 1 << 20
# Process a large corpus in multiple passes to limit how much data is shuffled at a time.
_TOKENS_PER_WAVE, _MOST_WAVES = 1 << 24, 2
_PARCELS = "shard bigint, salt bigint, data binary"
_PORTION_PARCELS = suffix_relay.PARCELS
_GROWN = f"{_PORTION_PARCELS}, states bigint, stems array<bigint>"
# Sentinel shard ID for the row that holds a portion's document metadata.
_DOCUMENTS = -1


@dataclass(frozen=True)
class TreeConfig:
    """Hyperparameters for state selection and smoothing.

    Attributes:
        max_depth: Maximum context length, in tokens.
        min_count: Minimum number of occurrences for a candidate context. Leave-one-out estimation
            requires at least two.
        min_divergence: Minimum Kullback-Leibler divergence from its suffix, in nats, to retain a
            candidate. It uses a leave-one-out estimate, since sparse counts would otherwise make
            every context look informative.
        discount: Amount subtracted from each count in a state and redistributed according to the
            distribution of its suffix.
        trunk_share: Limits the trunk to ``2 / trunk_share`` contexts per depth. All others are
            stored in the branches, so this does not affect which are retained.
    """

    max_depth: int = 4
    min_count: int = 2
    min_divergence: float = 0.01
    discount: float = 0.9
    trunk_share: float = 1e-4

    def __post_init__(self) -> None:
        if self.min_count < 2:
            raise ValueError("min_count must be at least 2")


@dataclass(frozen=True)
class Tree:
    """The trunk states ordered by depth, starting with the root.

    Attributes:
        contexts: Hash of each state's tokens, most recent token first.
        suffixes: Row ``d`` has each state's suffix of ``d`` tokens, or -1 if the state is shorter.
        salts: Number of salt buckets for each shard.
        branch_shards: Number of shards the branches are partitioned into.
        totals: Number of training tokens that follow each state.
        types: Number of distinct training tokens that follow each state.
        retained: Mask of retained states. The suffixes of a retained state are always retained.
    """

    contexts: np.ndarray
    suffixes: np.ndarray
    salts: np.ndarray
    branch_shards: int
    growth: TreeConfig
    totals: np.ndarray
    types: np.ndarray
    retained: np.ndarray


class SuffixModel(NamedTuple):
    """A trunk with its next-token count ``pages`` and ``branches``, stored as one row per shard."""

    tree: Tree
    pages: DataFrame
    branches: DataFrame

    def count_states(self) -> int:
        """Count the retained states in the trunk and branches, including the root."""
        return int(self.tree.retained.sum()) + (
            self.branches.agg(F.sum("states")).first()[0] or 0
        )


def train(docs: DataFrame, growth: TreeConfig = TreeConfig()) -> SuffixModel:
    """Train a reusable suffix tree model on the full ``text`` of every row.

    A null text is treated as empty and yields only the end-of-text token. Duplicate rows count each
    time, and other columns are ignored. Empty input produces a root-only tree, under which every
    text scores 0.
    """
    with _fit_tree(docs, F.lit(True), growth, for_later=True) as ((tree, *tables), _):
        return SuffixModel(
            tree, *(moved_to(docs.sparkSession, table) for table in tables)
        )


def score(docs: DataFrame, model: SuffixModel) -> DataFrame:
    """Score the full ``text`` of every row, returning its ``doc_id`` and four metrics.

    ``score`` is the text's log10 probability under the tree, and ``base_score`` under the root
    alone. ``n_tokens`` counts its tokens and ``n_known`` those seen in training. A null text is
    treated as empty. Rows are scored independently, even if their IDs are null or duplicated. Each
    text is tokenised whole, regardless of length, using about 50 bytes of memory per input byte.
    Other columns are ignored, and empty input returns no rows.
    """
    broadcast_tree = PerWorker.holding(docs.sparkSession, model.tree)
    gains_table = ScratchTable()
    with ExitStack() as response_stack:
        with ExitStack() as request_stack:
            with _tokenise_documents(docs, F.lit(False)) as (tokens, total_tokens):
                requests = request_stack.enter_context(
                    _build_pair_requests(tokens, broadcast_tree)
                )
            num_passes = _pass_count(total_tokens)
            portions = _lookup_pair_counts(
                requests, model.pages, broadcast_tree, num_passes, response_stack
            )
        for pass_index in range(num_passes):
            branches = model.branches.filter(F.col("shard") % num_passes == pass_index)
            query_fn = partial(_query_branches, branches, model.tree.growth.discount)
            events = _route_events(portions, broadcast_tree, pass_index, num_passes)
            suffix_relay.route_requests(
                events, model.tree.branch_shards, query_fn, gains_table
            )
        return moved_to(
            docs.sparkSession,
            _score_documents(portions, broadcast_tree, gains_table.read()),
        )


def train_and_score(
    docs: DataFrame, is_training: Column, growth: TreeConfig = TreeConfig()
) -> DataFrame:
    """Train on the ``is_training`` rows, ``score`` all rows, and add a ``train_tokens`` column.

    This takes half the work of training and scoring separately, since each token is routed once:
    the task that builds a shard also scores its tokens, and the branches are never stored. A null
    ``is_training`` is treated as false.
    """
    with _fit_tree(docs, is_training, growth, for_later=False) as (model, portions):
        gains = model.branches.filter(F.col("portion").isNotNull())
        scores = _score_documents(
            portions, PerWorker.holding(docs.sparkSession, model.tree), gains
        )
    train_tokens = F.lit(int(model.tree.totals[_ROOT])).cast("bigint")
    return moved_to(docs.sparkSession, scores).withColumn("train_tokens", train_tokens)


class _Tokens(NamedTuple):
    """Dictionary-encoded tokens: ``codes`` index the distinct ``words``, which are sorted by shard.

    ``documents`` holds the document IDs, null-ID mask, training flags and lengths.
    """

    documents: list[np.ndarray]
    words: np.ndarray
    shard_offsets: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def unpack(cls, data: bytes, num_shards: int = 1) -> "_Tokens":
        *documents, words, codes = unpack(data)
        shard_ids = (words % num_shards).astype(np.min_scalar_type(num_shards))
        order = np.argsort(shard_ids, kind="stable")
        ranks = np.empty(len(words), np.int64)
        ranks[order] = np.arange(len(words))
        shard_offsets = lengths_to_offsets(np.bincount(shard_ids, minlength=num_shards))
        return cls(
            documents,
            words[order],
            shard_offsets,
            ranks[codes],
            lengths_to_offsets(documents[3]),
        )

    def before(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the words with 0 appended for start-of-text, and each token's preceding code."""
        symbols = np.append(self.words, 0).view(np.uint64)
        return symbols, lag_values(self.codes, self.offsets, len(self.words))

    def states(self, tree: Tree) -> np.ndarray:
        """Return the longest retained state before each token."""
        retained_contexts, (symbols, prev_codes) = (
            pa.array(tree.contexts, mask=~tree.retained),
            self.before(),
        )

        def lookup_states(contexts: np.ndarray) -> np.ndarray:
            return (
                pc.index_in(contexts.view(np.int64), retained_contexts)
                .fill_null(_ROOT)
                .to_numpy()
            )

        unigram_hashes = extend_hash(np.ones_like(symbols), symbols)
        states = lookup_states(unigram_hashes)[prev_codes]
        positions = np.flatnonzero(states)
        contexts = unigram_hashes[prev_codes[positions]]
        for lag in range(1, len(tree.suffixes) - 1):
            can_extend = prev_codes[positions - lag + 1] < len(self.words)
            contexts = extend_hash(contexts, symbols[prev_codes[positions - lag]])
            matches = lookup_states(contexts) * can_extend
            positions, contexts = positions[matches > 0], contexts[matches > 0]
            states[positions] = matches[matches > 0]
        return states

    def by_shard(
        self, sorted_codes: np.ndarray
    ) -> Iterator[tuple[int, slice, np.ndarray, np.ndarray]]:
        """Yield each non-empty shard with its slice of the codes, its words and their counts."""
        run_lengths = np.bincount(sorted_codes)
        run_offsets = lengths_to_offsets(run_lengths)
        for shard in np.flatnonzero(np.diff(self.shard_offsets)).tolist():
            start, end = self.shard_offsets[shard : shard + 2]
            shard_slice = slice(run_offsets[start], run_offsets[end])
            yield shard, shard_slice, self.words[start:end], run_lengths[start:end]


class _Page(NamedTuple):
    """Counts by (token, state). A key packs an index into the sorted ``words`` above a state ID."""

    words: np.ndarray
    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def unpack(cls, data: bytes) -> "_Page":
        words, run_lengths, states, counts = unpack(data)
        return cls(
            words,
            offsets_to_row_indices(lengths_to_offsets(run_lengths)) << 32 | states,
            counts,
        )

    @classmethod
    def merge(cls, pages: list["_Page"]) -> "_Page":
        words = np.unique(
            np.concatenate([page.words for page in pages]), return_counts=True
        )[0]
        keys = [
            np.searchsorted(words, page.words)[page.places] << 32 | page.states
            for page in pages
        ]
        keys = np.concatenate(keys)
        counts = np.concatenate([page.counts for page in pages])
        order = np.argsort(keys)
        group_starts = group_offsets(keys[order])[:-1]
        return cls(
            words,
            keys[order[group_starts]],
            np.add.reduceat(counts[order], group_starts),
        )

    @property
    def places(self) -> np.ndarray:
        return self.keys >> 32

    @property
    def states(self) -> np.ndarray:
        return self.keys & _LOW_HALF

    def pack(self) -> bytes:
        run_lengths = np.bincount(self.places, minlength=len(self.words))
        return pack(self.words, run_lengths, self.states, self.counts)

    def moved_to(self, target_states: np.ndarray) -> "_Page":
        """Remap each state's counts to its target state, dropping those whose target is -1."""
        states = target_states[self.states]
        return _Page(
            self.words,
            (self.places << 32 | states)[states >= 0],
            self.counts[states >= 0],
        )

    def count(self, places: np.ndarray, states: np.ndarray | int) -> np.ndarray:
        indices = find_sorted(self.keys, places << 32 | states)
        return (
            self.counts[indices] * (indices >= 0)
            if len(self.keys)
            else np.zeros(len(indices), int)
        )


@contextmanager
def _fit_tree(
    docs: DataFrame, is_training: Column, growth: TreeConfig, for_later: bool
) -> Iterator[tuple[SuffixModel, DataFrame]]:
    """Fit a tree, and yield the model and the portions of ``docs`` with their trunk counts.

    The portions are only valid inside the context. If ``for_later`` is false, the branches hold
    each portion's score gains instead of states.
    """
    spark = docs.sparkSession
    branches = ScratchTable()
    with ExitStack() as response_stack:
        with ExitStack() as request_stack:
            with _tokenise_documents(docs, is_training) as (tokens, total_tokens):
                trunk_structure = PerWorker.holding(
                    spark, _find_trunk_contexts(tokens, total_tokens, growth)
                )
                requests = request_stack.enter_context(
                    _build_pair_requests(tokens, trunk_structure)
                )
            tree, pages, gains = _build_trunk(requests, trunk_structure)
            broadcast_tree = PerWorker.holding(spark, tree)
            num_passes = _pass_count(total_tokens)
            portions = _lookup_pair_counts(
                requests, pages, broadcast_tree, num_passes, response_stack
            )
        for pass_index in range(num_passes):
            events = _route_events(portions, broadcast_tree, pass_index, num_passes)
            build_fn = partial(_build_branches, growth, for_later)
            suffix_relay.route_requests(events, tree.branch_shards, build_fn, branches)
        branch_parents = branches.read().select(F.explode("stems")).distinct().collect()

        is_selected = (tree.totals >= growth.min_count) & (
            gains >= growth.min_divergence * tree.totals
        )
        is_selected[[_ROOT, *(state for (state,) in branch_parents)]] = True
        retained = np.isin(np.arange(len(is_selected)), tree.suffixes[:, is_selected])
        yield SuffixModel(
            replace(tree, retained=retained), pages, branches.read()
        ), portions


@contextmanager
def _tokenise_documents(
    docs: DataFrame, is_training: Column
) -> Iterator[tuple[DataFrame, int]]:
    """Tokenise the texts into one row per portion, and yield the rows and total token count.

    Materialising the rows keeps the portions stable, so responses still match after a task retry.
    The rows, and all tables derived from them, belong to a session whose shuffles are short-lived.
    """

    def tokenise(batches: Batches) -> Batches:
        first_portion_id = TaskContext.get().partitionId() << 32
        for portion_id, batch in enumerate(
            split_text_batches(batches, _PORTION_BYTES), first_portion_id
        ):
            lowercased, spans = split_lowercase_words(batch["text"])
            vocabulary, codes = distinct(lowercased, spans)
            words = _hash_words([*vocabulary.to_numpy(zero_copy_only=False), b""])
            tokens = Ragged(codes, spans.offsets).ending_with(len(vocabulary))
            ids = batch["doc_id"]
            documents = map(
                np.array, (ids.fill_null(0), ids.is_null(), batch["is_training"])
            )
            data = pack(*documents, tokens.lengths, words, tokens.values)
            num_tokens = len(tokens.values)
            yield pa.record_batch(
                {"portion": [portion_id], "size": [num_tokens], "data": [data]}
            )

    training_flag = is_training.eqNullSafe(True).alias("is_training")
    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text"), training_flag
    )
    tokenised = texts.mapInArrow(tokenise, "portion bigint, size bigint, data binary")
    with temporary_table(tokenised) as tokens:
        total_tokens = tokens.agg(F.sum("size")).first()[0] or 0
        yield with_shuffle_cleanup(tokens.drop("size")), total_tokens


def _pass_count(total_tokens: int) -> int:
    return min(total_tokens // _TOKENS_PER_WAVE + 1, _MOST_WAVES)


def _build_trunk(
    requests: DataFrame, trunk_structure: PerWorker[Tree]
) -> tuple[Tree, DataFrame, np.ndarray]:
    """Return the unpruned trunk, its pages and each state's log-likelihood gain over its suffix."""
    spark = requests.sparkSession
    tree = trunk_structure.get()
    pages = materialise(
        requests.filter(F.col("shard") != _DOCUMENTS)
        .groupBy("shard", "salt")
        .applyInArrow(_make_page_merger(None), _PARCELS)
        .groupBy("shard")
        .applyInArrow(_make_page_merger(trunk_structure), _PARCELS)
    )
    totals, types = _sum_by_state(
        pages, trunk_structure, lambda page, _: [page.counts, page.counts > 0], 2
    )
    tree = replace(tree, totals=totals, types=types)
    (gains,) = _sum_by_state(pages, PerWorker.holding(spark, tree), _log_gains, 1)
    return tree, pages, gains


def _find_trunk_contexts(
    portions: DataFrame, total_tokens: int, growth: TreeConfig
) -> Tree:
    """Find the contexts frequent enough to fill a quarter of a branch shard.

    Each portion reports contexts whose local frequency reaches half that share, or half of
    ``trunk_share`` if larger. A context's unreported count is thus below the same share overall.
    """
    num_partitions = get_shuffle_partitions(portions.sparkSession)
    branch_shards = max(num_partitions, total_tokens // _TOKENS_PER_BRANCH_SHARD)
    min_share = max(growth.trunk_share, 1 / (4 * branch_shards)) / 2
    schema = "depth bigint, context bigint, suffix bigint, symbol bigint, count bigint"
    local_counts = portions.mapInArrow(
        partial(_emit_frequent_contexts, growth.max_depth, min_share), schema
    )
    global_counts = local_counts.groupBy(*local_counts.columns[:-1]).agg(
        F.sum("count").alias("count")
    )
    count_threshold = max(min_share, 1 / (4 * branch_shards)) * total_tokens
    frequent_rows = sorted(
        global_counts.filter(F.col("count") >= count_threshold).collect()
    )
    depths, contexts, suffix_hashes, symbols, counts = np.array(
        [(0, 1, 1, 0, total_tokens), *frequent_rows]
    ).T

    order = np.argsort(contexts)
    parents = order[find_sorted(contexts[order], suffix_hashes)]
    suffixes = np.full((depths.max() + 1, len(depths)), -1)
    states = np.arange(len(depths))
    for depth in range(depths.max(), -1, -1):
        at_depth = depths[states] == depth
        suffixes[depth, at_depth], states[at_depth] = (
            states[at_depth],
            parents[states[at_depth]],
        )

    # Single-token contexts give the frequent words; start-of-text and end-of-text counts are equal.
    num_shards = max(num_partitions, total_tokens // _TOKENS_PER_SHARD)
    words = np.where(symbols == 0, _hash_words([b""]), symbols)[depths == 1]
    loads = (
        np.bincount(words % num_shards, counts[depths == 1], num_shards)
        * num_shards
        / max(total_tokens, 1)
    )
    salts = loads.astype(np.int64) + 1
    return Tree(
        contexts, suffixes, salts, branch_shards, growth, counts, counts, counts >= 0
    )


def _emit_frequent_contexts(max_depth: int, least: float, batches: Batches) -> Batches:
    column_names = ["depth", "context", "suffix", "symbol", "count"]
    for _, data in _iter_rows(batches):
        symbols, prev_codes = _Tokens.unpack(data).before()
        positions, states, contexts = (
            np.arange(len(prev_codes)),
            0,
            np.ones(1, np.uint64),
        )
        for lag in range(max_depth):
            keys, states = factorize_keys(
                states * len(symbols) + prev_codes[positions - lag]
            )
            counts = np.bincount(states)
            is_frequent = counts >= least * len(prev_codes)
            suffix_indices, first_codes = np.divmod(keys[is_frequent], len(symbols))
            hash_inputs = contexts[suffix_indices], symbols[first_codes]
            contexts = extend_hash(*hash_inputs)
            hash_columns = (x.view(np.int64) for x in (contexts, *hash_inputs))
            depths = np.full(len(contexts), lag + 1)
            yield pa.record_batch(
                [depths, *hash_columns, counts[is_frequent]], column_names
            )
            can_extend = (is_frequent & (symbols[keys % len(symbols)] != 0))[states]
            positions = positions[can_extend]
            states = (np.cumsum(is_frequent) - 1)[states[can_extend]]


def _build_pair_requests(
    tokens: DataFrame, shared: PerWorker[Tree]
) -> AbstractContextManager[DataFrame]:
    """Emit each portion's distinct (token, state) pairs, training counts and encoded texts."""

    def emit_requests(batches: Batches) -> Batches:
        tree = shared.get()
        for portion_id, data in _iter_rows(batches):
            encoded = _Tokens.unpack(data, len(tree.salts))
            keys, pair_codes = factorize_keys(
                encoded.codes * len(tree.contexts) + encoded.states(tree)
            )
            codes, states = np.divmod(keys, len(tree.contexts))
            *_, is_training, lengths = encoded.documents
            counts = np.bincount(
                pair_codes[np.repeat(is_training > 0, lengths)], minlength=len(keys)
            )
            payloads = {
                shard: pack(
                    words, run_lengths, states[shard_slice], counts[shard_slice]
                )
                for shard, shard_slice, words, run_lengths in encoded.by_shard(codes)
            }
            payloads[_DOCUMENTS] = pack(*encoded.documents, pair_codes)
            shards = np.array([*payloads])
            salts = (
                xxh3_64_intdigest(portion_id.to_bytes(8)) % 2**32 % tree.salts[shards]
            )
            columns = (
                shards,
                salts,
                [*payloads.values()],
                pa.repeat(portion_id, len(payloads)),
            )
            yield pa.record_batch([*columns], ["shard", "salt", "data", "portion"])

    return temporary_table(
        tokens.mapInArrow(emit_requests, f"{_PARCELS}, portion bigint")
    )


def _make_page_merger(
    shared: PerWorker[Tree] | None,
) -> Callable[[tuple, Batches], Batches]:
    """Return a function that merges a group's pages and, given a tree, rolls them up by suffix."""

    def merge_pages(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffer, pending_pairs = [], 0
        for batch in batches:
            for data in batch["data"]:
                buffer.append(_Page.unpack(data.as_py()))
                pending_pairs += len(buffer[-1].keys)
                if pending_pairs > max(_PAIRS_PER_MERGE, len(buffer[0].keys)):
                    buffer, pending_pairs = [_Page.merge(buffer)], 0
        page = _Page.merge(buffer)
        if shared is not None:
            page = _Page.merge(
                [page.moved_to(suffixes) for suffixes in shared.get().suffixes]
            )
        yield pa.record_batch(
            {"shard": [key[0].as_py()], "salt": [0], "data": [page.pack()]}
        )

    return merge_pages


def _sum_by_state(
    pages: DataFrame,
    shared: PerWorker[Tree],
    metrics_fn: Callable[[_Page, Tree], list[np.ndarray]],
    count: int,
) -> np.ndarray:
    """Sum, by state, each of the ``count`` metrics that ``metrics_fn`` computes per page entry."""
    metric_names = [f"figure_{number}" for number in range(count)]
    num_states = len(shared.get().contexts)

    def sum_partition(batches: Batches) -> Batches:
        sums = np.zeros((count, num_states))
        for batch in batches:
            for data in batch["data"]:
                page = _Page.unpack(data.as_py())
                sums += [
                    np.bincount(page.states, x, num_states)
                    for x in metrics_fn(page, shared.get())
                ]
        yield pa.record_batch([np.arange(num_states), *sums], ["state", *metric_names])

    partial_sums = pages.mapInArrow(
        sum_partition,
        ", ".join(["state bigint", *(f"{x} double" for x in metric_names)]),
    )
    rows = partial_sums.groupBy("state").sum(*metric_names).collect()
    return np.array(sorted(rows)).T[1:] if rows else np.zeros((count, num_states))


def _log_gains(page: _Page, tree: Tree) -> list[np.ndarray]:
    """Compute each entry's leave-one-out log-likelihood gain in its state over the suffix."""
    counts = [
        page.count(page.places, _ROOT),
        *_iter_suffix_counts(page, tree, page.places, page.states),
    ]
    _, suffix_probs, state_probs = _probabilities(tree, page.states, counts, left_out=1)
    return [page.counts * np.log(state_probs / suffix_probs)]


def _iter_suffix_counts(
    page: _Page, tree: Tree, places: np.ndarray, states: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, for each depth from 1, the suffix counts of the pairs at least that deep."""
    for suffixes in tree.suffixes[1:, states]:
        yield page.count(places[suffixes >= 0], suffixes[suffixes >= 0])


def _probabilities(
    tree: Tree, states: np.ndarray, counts: list[np.ndarray], left_out: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pair's smoothed probability at the root, its state's suffix and its state.

    Pruned states back off to their longest retained suffix.
    """
    denominator = max(tree.totals[_ROOT] - left_out, 0) + tree.types[_ROOT] + 1
    root_probs = (np.maximum(counts[0] - left_out, 0) + 1) / denominator
    suffix_probs = root_probs.copy()
    state_probs = root_probs.copy()
    discount = tree.growth.discount
    for suffixes, count in zip(tree.suffixes[1:], counts[1:]):
        rows = np.flatnonzero(suffixes[states] >= 0)
        state = suffixes[states[rows]]
        held_out = np.minimum(count, left_out)
        total = tree.totals[state] - held_out
        types = tree.types[state] - held_out * (count == 1)
        suffix_probs[rows] = backoff_probs = state_probs[rows]
        mass = (
            np.maximum(count - held_out - discount, 0)
            + discount * types * backoff_probs
        )
        state_probs[rows] = np.divide(
            mass, total, out=backoff_probs, where=(total > 0) & tree.retained[state]
        )
    return root_probs, suffix_probs, state_probs


def _lookup_pair_counts(
    requests: DataFrame,
    pages: DataFrame,
    tree: PerWorker[Tree],
    num_passes: int,
    exit_stack: ExitStack,
) -> DataFrame:
    """Return one row per ``portion``, with its ``texts`` and the looked-up counts in ``pairs``."""
    replicated_pages = pages.mapInArrow(partial(_replicate_pages, tree), _PARCELS)
    is_metadata = F.col("shard") == _DOCUMENTS
    pass_results = []
    for pass_index in range(num_passes):
        pass_requests = requests.filter(
            F.pmod(F.hash("portion"), num_passes) == pass_index
        )
        responses = (
            pass_requests.filter(~is_metadata)
            .unionByName(replicated_pages, allowMissingColumns=True)
            .repartition("shard", "salt")
            .sortWithinPartitions("shard", "salt", F.asc_nulls_first("portion"))
            .mapInArrow(partial(_answer_requests, tree), _PORTION_PARCELS)
            .union(pass_requests.filter(is_metadata).select("portion", "shard", "data"))
            .groupBy("portion")
            .applyInArrow(
                _assemble_responses, "portion bigint, texts binary, pairs binary"
            )
        )
        pass_results.append(exit_stack.enter_context(temporary_table(responses)))
    return union_all(pass_results)


def _replicate_pages(shared: PerWorker[Tree], batches: Batches) -> Batches:
    """Replicate each shard's page to all of its salt buckets."""
    for shard, _, data in _iter_rows(batches):
        for salt in range(shared.get().salts[shard]):
            yield pa.record_batch({"shard": [shard], "salt": [salt], "data": [data]})


def _answer_requests(shared: PerWorker[Tree], batches: Batches) -> Batches:
    """Look up each shard's requests in its page, which must be sorted ahead of them."""
    tree, page_cache = shared.get(), {}
    empty_page = _Page(*np.zeros((3, 0), np.int64)), np.array([NO_WORD])
    for shard, _, data, portion_id in _iter_rows(batches):
        if portion_id is None:
            page = _Page.unpack(data)
            page_cache = {shard: (page, _assign_word_ids(page, shard, len(tree.salts)))}
        else:
            response = _lookup_counts(*page_cache.get(shard, empty_page), tree, data)
            yield pa.record_batch(
                {"portion": [portion_id], "shard": [shard], "data": [response]}
            )


def _assign_word_ids(page: _Page, shard: int, num_shards: int) -> np.ndarray:
    """Assign globally unique word IDs, smaller for frequent words. Index -1 maps to ``NO_WORD``."""
    order = np.argsort(-page.counts[page.states == _ROOT], kind="stable")
    return np.append(FIRST_WORD + np.argsort(order) * num_shards + shard, NO_WORD)


def _lookup_counts(
    page: _Page, word_ids: np.ndarray, tree: Tree, request: bytes
) -> bytes:
    """Serialise the ID and count of each requested word, and the suffix counts of each pair."""
    words, run_lengths, states, _ = unpack(request)
    word_indices = find_sorted(page.words, words)
    suffix_counts = _iter_suffix_counts(
        page, tree, np.repeat(word_indices, run_lengths), states
    )
    return pack(
        word_ids[word_indices],
        page.count(word_indices, _ROOT),
        run_lengths,
        states,
        *suffix_counts,
    )


def _assemble_responses(portion: pa.Table) -> pa.Table:
    texts, *responses = portion.sort_by("shard")["data"].to_pylist()
    pairs = pack(*map(np.concatenate, zip(*map(unpack, responses))))
    return pa.table(
        {"portion": portion["portion"][:1], "texts": [texts], "pairs": [pairs]}
    )


def _route_events(
    portions: DataFrame, shared: PerWorker[Tree], pass_index: int, num_passes: int
) -> DataFrame:
    """Route each portion's tokens to their branch shards, for the shards in this pass only."""
    shards = range(pass_index, shared.get().branch_shards, num_passes)
    range_size = suffix_relay.shards_per_range(shards.stop)

    def emit_events(batches: Batches) -> Batches:
        tree = shared.get()
        depths = (tree.suffixes[1:] >= 0).sum(axis=0)
        for portion_id, *data in _iter_rows(batches):
            portion = Portion.unpack(*data)
            probs = [
                _probabilities(tree, portion.states, portion.counts, x)[-1]
                for x in (0, 1)
            ]
            if payloads := dict(
                partition_events(
                    portion, probs, depths, tree.growth.max_depth, shards, range_size
                )
            ):
                columns = (
                    pa.repeat(portion_id, len(payloads)),
                    [*payloads],
                    [*payloads.values()],
                )
                yield pa.record_batch([*columns], ["portion", "shard", "data"])

    return portions.mapInArrow(emit_events, _PORTION_PARCELS)


def _build_branches(growth: TreeConfig, for_later: bool, dealt: DataFrame) -> DataFrame:
    """Build each branch shard, returning its states if ``for_later`` and otherwise its gains."""

    def build_shard(requests: pa.Table) -> pa.Table:
        events = Events.unpack(requests["data"].to_pylist())
        hyperparams = growth.min_count, growth.min_divergence, growth.discount
        branches, gains = Branches.grow(events, *hyperparams)
        summary = {
            "portion": pa.nulls(1, pa.int64()),
            "shard": requests["shard"][:1],
            "data": [branches.pack() if for_later else b""],
            "states": [branches.size],
            "stems": pa.array([branches.stems], pa.list_(pa.int64())),
        }
        tables = [pa.table(summary)]
        if not for_later:
            tables.append(
                requests.drop("data").append_column(
                    "data", [[*events.sums_by_text(gains)]]
                )
            )
        return pa.concat_tables(tables, promote_options="default")

    return dealt.groupBy("shard").applyInArrow(build_shard, _GROWN)


def _query_branches(
    branches: DataFrame, discount: float, dealt: DataFrame
) -> DataFrame:
    """Compute each request's per-document score gains from the stored branches of its shard."""
    return (
        dealt.unionByName(branches.select("shard", "data"), allowMissingColumns=True)
        .repartition("shard")
        .sortWithinPartitions("shard", F.asc_nulls_first("portion"))
        .mapInArrow(partial(_sum_branch_gains, discount), _PORTION_PARCELS)
    )


def _sum_branch_gains(discount: float, batches: Batches) -> Batches:
    """Sum token gains by document. A shard's branches must be sorted ahead of its requests."""
    branch_cache = {}
    for portion_id, shard, data in _iter_rows(batches):
        if portion_id is None:
            branch_cache = {shard: Branches.unpack(data)}
        elif shard in branch_cache:
            events = Events.unpack([data])
            response = events.sums_by_text(branch_cache[shard].gains(events, discount))
            yield pa.record_batch(
                {"portion": [portion_id], "shard": [shard], "data": [*response]}
            )


def _score_documents(
    portions: DataFrame, shared: PerWorker[Tree], gains: DataFrame
) -> DataFrame:
    """Score the documents under the pruned trunk, and add their gains from the branches."""

    def score_with_trunk(batches: Batches) -> Batches:
        for portion_id, *data in _iter_rows(batches):
            portion = Portion.unpack(*data)
            root_probs, _, state_probs = _probabilities(
                shared.get(), portion.states, portion.counts
            )
            metrics = (
                portion.counts[0] > 0,
                np.log10(root_probs),
                np.log10(state_probs / root_probs),
            )
            offsets = lengths_to_offsets(portion.lengths)
            sums = (row_sums(x[portion.codes], offsets).view(np.int64) for x in metrics)
            payload = pack(portion.doc_ids, portion.lacks_id, portion.lengths, *sums)
            yield pa.record_batch(
                {"portion": [portion_id], "shard": [_DOCUMENTS], "data": [payload]}
            )

    trunk_scores = materialise(portions.mapInArrow(score_with_trunk, _PORTION_PARCELS))
    schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
    partial_scores = trunk_scores.union(gains.select(*trunk_scores.columns))
    return partial_scores.groupBy("portion").applyInArrow(_sum_document_scores, schema)


def _sum_document_scores(portion: pa.Table) -> pa.Table:
    trunk_scores, *responses = map(unpack, portion.sort_by("shard")["data"].to_pylist())
    doc_ids, is_null, lengths, *sums = trunk_scores
    known_counts, base_scores, total_gains = (x.view(np.float64) for x in sums)
    for index_deltas, gains in responses:
        total_gains[np.cumsum(index_deltas)] += from_bits(gains)
    return pa.table(
        {
            "doc_id": pa.array(doc_ids, mask=is_null > 0),
            "n_tokens": lengths,
            "n_known": known_counts.astype(np.int64),
            "base_score": base_scores,
            "score": base_scores + total_gains,
        }
    )


def _iter_rows(batches: Batches) -> Iterator[list]:
    """Yield rows as Python lists, converting one at a time because the values are large."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield [value.as_py() for value in row]


def _hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(
        np.int64
    )
