"""Align the tokens that two tokenizers, A and B, produce for the same texts.

Model distillation and transferring embeddings to a new vocabulary both need a mapping between
tokens. Every byte offset at which an A token and a B token both end marks the end of a *group*,
and those two tokens form a *link*.

Each batch of text is processed with Arrow kernels. The ID lists are flattened, keeping each token's
parent index. A per-document cumulative sum of token lengths gives the end offsets, and an Acero
hash join on document and end offset finds the links. Tasks count their linked ID pairs with
``Table.group_by``, and Spark merges those partial counts. Texts and tokens are never shuffled.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import with_struct_fields
from tallyhouse.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    offsets_to_row_indices,
    batch_slices,
    row_sums,
)
from tallyhouse.llm.tasks import Batches, PerWorker, apply_kernel, struct_array
from tallyhouse.llm.vocabularies import Vocabulary, with_leading_space

_ALIGNMENT = """struct<
    a_ids: array<int>, b_ids: array<int>, groups: string, links: binary, n_links: bigint
>"""
_PAIR = ["a_id", "b_id"]
# Alignment uses far more memory per byte of text than encoding does.
_TEXT_BYTES_AT_ONCE = 1 << 18
_TOKENS_PER_JOIN = 1 << 15
_LINKS_AT_ONCE = 1 << 19


def align_tokens(
    docs: DataFrame, a: PerWorker[Vocabulary], b: PerWorker[Vocabulary]
) -> DataFrame:
    """Encode each full ``text`` with both tokenizers and add the token IDs and their alignment.

    ``a_ids`` and ``b_ids`` hold the token IDs. ``groups`` formats them by group, as in
    ``a1,a2|b1;a3|b2,b3``. ``links`` holds the last A ID and B ID of each of the ``n_links``
    groups, packed as little-endian 16-bit integers (32-bit if a vocabulary requires it). Spark
    stores this far more efficiently than arrays.

    Results are empty if the text is null, empty or invalid UTF-8, or if either tokenizer's output
    does not decode to exactly the text with a leading space. Rows are aligned independently,
    regardless of ID. Each text, however long, is aligned by a single Python worker, using about
    30 bytes of memory per byte of prose. Other columns are preserved unless an output column has
    the same name. Empty input returns no rows.
    """

    def encode_and_align(texts: pa.Array) -> pa.Array:
        a_side, b_side = (
            _Side.encode(texts, vocabulary.get()) for vocabulary in (a, b)
        )
        slices = batch_slices(pc.binary_length(texts).to_numpy(), _TEXT_BYTES_AT_ONCE)
        return pa.concat_arrays(
            [_align_batch(texts[s], a_side.part(s), b_side.part(s)) for s in slices]
        )

    text = F.coalesce(F.try_validate_utf8("text"), F.lit(""))
    return with_struct_fields(docs, apply_kernel(encode_and_align, text, _ALIGNMENT))


def count_pairs(aligned: DataFrame) -> DataFrame:
    """Return the link ``count`` for each observed pair of ``a_id`` and ``b_id``.

    ``is_best`` flags the most frequent pairs for each B ID, including ties. Duplicate rows are
    counted each time. Each task pre-aggregates to one row per pair, so frequent tokens cause no skew.
    """
    links = aligned.select("links", "n_links")
    partial_counts = links.mapInArrow(_count_links, "a_id int, b_id int, count bigint")
    counts = partial_counts.groupBy(*_PAIR).agg(F.sum("count").alias("count"))
    max_count = F.max("count").over(Window.partitionBy("b_id"))
    return counts.withColumn("is_best", F.col("count") == max_count)


def score_links(aligned: DataFrame) -> DataFrame:
    """Score each row's links by their corpus-wide frequency from ``count_pairs``.

    ``n_best`` counts the row's ``is_best`` links, and ``count_sum`` sums the pair counts of all its
    links; both are 0 if there are no links. ``aligned`` is scanned twice, so write it out first.

    The counts are broadcast because their size is bounded by the vocabularies, not the corpus: one
    of two linked tokens is a suffix of the other, and a token has only as many suffixes as bytes.
    """
    counts = PerWorker.holding(aligned.sparkSession, count_pairs(aligned).toArrow())

    def score_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for columns in batches:
            for rows, links in _iter_link_tables(*columns):
                yield _score_link_batch(links, rows, counts.get())

    score_udf = F.arrow_udf(score_batches, "struct<n_best: bigint, count_sum: bigint>")
    return with_struct_fields(aligned, score_udf("links", "n_links"))


class _Side(NamedTuple):
    """One tokenizer's ``ids`` lists, with lookups for each ID's bytes, length and decimal string."""

    ids: pa.Array
    token_bytes: pa.Array
    lengths: pa.Array
    decimals: pa.Array

    @classmethod
    def encode(cls, texts: pa.Array, vocabulary: Vocabulary) -> "_Side":
        token_bytes = vocabulary.token_bytes
        id_strings = pa.array(np.arange(len(token_bytes))).cast(pa.string())
        return cls(
            vocabulary.encode(texts),
            token_bytes,
            pc.binary_length(token_bytes),
            id_strings,
        )

    def part(self, rows: slice) -> "_Side":
        """Copy a slice of the ID lists so that their offsets start at zero."""
        return self._replace(ids=pa.concat_arrays([self.ids[rows]]))

    def only(self, mask: pa.Array) -> "_Side":
        """Replace ID lists with empty lists where ``mask`` is false."""
        return self._replace(
            ids=pc.if_else(mask, self.ids, pa.scalar([], self.ids.type))
        )

    def spelled(self) -> pa.Array:
        """Decode each ID list by concatenating its token bytes."""
        return _join_strings(
            self.token_bytes.take(pc.list_flatten(self.ids)), self.ids.offsets, b""
        )

    def token_ends(self) -> pa.Array:
        """Return each token's join key: document index (high 32 bits) and end offset (low 32)."""
        doc_indices = pc.list_parent_indices(self.ids)
        end_offsets = pc.cumulative_sum(self.lengths.take(pc.list_flatten(self.ids)))
        doc_starts = _ends_to_offsets(end_offsets).take(self.ids.offsets)
        return pc.add(
            pc.shift_left(doc_indices, 32),
            pc.subtract(end_offsets, doc_starts.take(doc_indices)),
        )

    def groups(self, bounds: np.ndarray) -> pa.Array:
        """Format the flattened IDs between consecutive ``bounds`` as comma-separated strings."""
        ids = pc.list_flatten(self.ids)[bounds[0] : bounds[-1]]
        return _join_strings(self.decimals.take(ids), bounds - bounds[0], ",")

    def last_ids(self, bounds: np.ndarray) -> pa.Array:
        """Return the last token ID of each group delimited by ``bounds``."""
        return pc.list_flatten(self.ids).take(bounds[1:] - 1)


def _align_batch(texts: pa.Array, a: _Side, b: _Side) -> pa.Array:
    expected = with_leading_space(texts).cast(pa.binary())
    is_lossless = pc.and_(
        pc.equal(a.spelled(), expected), pc.equal(b.spelled(), expected)
    )
    a, b = (side.only(pc.and_(is_lossless, pc.not_equal(texts, ""))) for side in (a, b))

    a_bounds, b_bounds = _group_bounds(a.token_ends(), b.token_ends())
    doc_offsets = np.searchsorted(a_bounds, a.ids.offsets)
    slices = (
        slice(i, i + _LINKS_AT_ONCE + 1)
        for i in range(0, len(a_bounds), _LINKS_AT_ONCE)
    )
    group_pairs = ((a.groups(a_bounds[s]), b.groups(b_bounds[s])) for s in slices)
    groups = pa.concat_arrays(
        [pc.binary_join_element_wise(*pair, "|") for pair in group_pairs]
    )
    id_dtype = (
        "<u2" if max(len(a.token_bytes), len(b.token_bytes)) <= 1 << 16 else "<u4"
    )
    link_ids = np.column_stack([a.last_ids(a_bounds), b.last_ids(b_bounds)]).astype(
        id_dtype
    )
    return struct_array(
        a_ids=a.ids,
        b_ids=b.ids,
        groups=_join_strings(groups, doc_offsets, ";"),
        links=Ragged(link_ids.ravel(), 2 * doc_offsets).to_binary().cast(pa.binary()),
        n_links=np.diff(doc_offsets),
    )


def _group_bounds(a_ends: pa.Array, b_ends: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the group start offsets into each side's flattened IDs, plus the final end offset.

    The keys are sorted, so they are joined in chunks. This keeps the hash table small for any text.
    """
    a = pa.table(
        {"end": a_ends, "a_stop": np.arange(1, len(a_ends) + 1, dtype=np.int32)}
    )
    b = pa.table(
        {"end": b_ends, "b_stop": np.arange(1, len(b_ends) + 1, dtype=np.int32)}
    )
    b_chunk_starts = np.searchsorted(b_ends, a_ends.to_numpy()[::_TOKENS_PER_JOIN])
    a_to_b = np.full(len(a) + 1, -1, np.int32)
    a_to_b[0] = 0
    for chunk_index, (start, stop) in enumerate(pairwise([*b_chunk_starts, len(b)])):
        a_chunk = a.slice(chunk_index * _TOKENS_PER_JOIN, _TOKENS_PER_JOIN)
        links = a_chunk.join(b[start:stop], "end", join_type="inner", use_threads=False)
        a_to_b[links["a_stop"].to_numpy()] = links["b_stop"].to_numpy()
    a_bounds = np.flatnonzero(a_to_b >= 0).astype(np.int32)
    return a_bounds, a_to_b[a_bounds]


def _count_links(batches: Batches) -> Batches:
    totals = []
    for batch in batches:
        for _, links in _iter_link_tables(*batch.columns):
            counts = _aggregate_by(links, _PAIR, count=([], "count_all"))
            totals = [
                _aggregate_by(
                    pa.concat_tables([*totals, counts]), _PAIR, count=("count", "sum")
                )
            ]
    for table in totals:
        yield from table.to_batches()


def _score_link_batch(links: pa.Table, rows: int, counts: pa.Table) -> pa.Array:
    def pack_pair_keys(pairs: pa.Table) -> pa.ChunkedArray:
        return pc.add(pc.shift_left(pairs["a_id"].cast(pa.int64()), 32), pairs["b_id"])

    pair_indices = pc.index_in(pack_pair_keys(links), pack_pair_keys(counts))
    offsets = np.searchsorted(links["document"], np.arange(rows + 1))
    n_best, count_sum = (
        row_sums(counts[name].take(pair_indices).to_numpy(), offsets, np.int64)
        for name in ("is_best", "count")
    )
    return struct_array(n_best=n_best, count_sum=count_sum)


def _iter_link_tables(
    links: pa.Array, n_links: pa.Array
) -> Iterator[tuple[int, pa.Table]]:
    """Yield the row count and a table of unpacked links for each batch of whole rows."""
    for row_slice in batch_slices(n_links.to_numpy(), _LINKS_AT_ONCE):
        doc_indices = offsets_to_row_indices(
            lengths_to_offsets(n_links[row_slice].to_numpy())
        )
        packed = Ragged.from_arrow(links[row_slice]).values
        ids = packed.view(
            "<u2" if len(packed) == 4 * len(doc_indices) else "<u4"
        ).astype(np.int32)
        yield len(links[row_slice]), pa.table(
            [doc_indices, ids[::2], ids[1::2]], ["document", *_PAIR]
        )
        pa.default_memory_pool().release_unused()


def _aggregate_by(rows: pa.Table, keys: list[str], **aggregates: tuple) -> pa.Table:
    grouped = rows.group_by(keys, use_threads=False).aggregate([*aggregates.values()])
    return grouped.rename_columns([*keys, *aggregates])


def _join_strings(
    values: pa.Array, offsets: pa.Array | np.ndarray, separator: str | bytes
) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(offsets, values), separator)


def _ends_to_offsets(ends: pa.Array) -> pa.Array:
    return pa.concat_arrays([pa.array([0], ends.type), ends])
