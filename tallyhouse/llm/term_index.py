"""Term frequencies by language and source, using single-pass in-memory indexing (SPIMI).

Each task inverts its texts into a *block* of postings until it reaches the memory limit (Heinz and
Zobel, 2003). It then spills the block as one term-sorted *run* per hash shard of the terms, split
into pages. Spark's shuffle acts as the spill storage: it delivers each shard's pages sorted by
first term, the order a heap merge needs. A merge therefore holds only one page per run and the
totals for one term. A frequent term costs one entry per block, however often it occurs.
"""

import heapq
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from tallyhouse.llm.ragged import (
    Ragged,
    group_offsets,
    lengths_to_offsets,
    offsets_to_row_indices,
    sum_by_key,
)
from tallyhouse.llm.tasks import Batches, split_text_batches
from tallyhouse.llm.words import distinct, find_runs, translate
from tallyhouse.session import get_shuffle_partitions

BLOCK_BYTES = 48 << 20

# A run entry: (term bytes, language, document frequency, sources, count per source).
Entry = tuple[bytes, str, int, list[str], list[int]]

# Terms consist of ASCII letters and any non-ASCII characters.
_IS_TERM_BYTE = bytes(
    byte >= 0x80 or chr(byte) in string.ascii_letters for byte in range(256)
)
_LOW_HALF = 0xFFFFFFFF
_PAGE_POSTINGS = 1024
_TERMS_PER_BATCH = 1024
_PAGES = """
    shard bigint, first_term binary, terms array<binary>, langs array<string>,
    documents array<bigint>, lengths array<bigint>, sources array<string>, counts array<bigint>"""
_FREQUENCIES = "lang string, term string, documents bigint, total bigint, counts map<string,bigint>"


def select_labelled_texts(docs: DataFrame) -> DataFrame:
    """Select ``lang``, ``source`` and ``text``, with nulls as empty and invalid UTF-8 as U+FFFD."""
    column_names = "lang", "source", "text"
    return docs.select(
        *(F.make_valid_utf8(F.coalesce(x, F.lit(""))).alias(x) for x in column_names)
    )


def term_frequencies(
    docs: DataFrame, min_documents: int = 1, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each ``term`` found in at least ``min_documents`` of a ``lang``, with A-Z lowercased.

    ``documents`` is the document frequency, ``total`` is the term's count in the language, and
    ``counts`` maps each source containing the term to its count there. A null text, language or
    source is treated as empty. Every row counts as a document, including duplicates, and each text
    is processed whole regardless of length. Other columns are ignored, and empty input returns no
    rows.
    """
    num_shards = get_shuffle_partitions(docs.sparkSession)
    return (
        select_labelled_texts(docs)
        .mapInArrow(partial(_build_inverted_index, num_shards, block_bytes), _PAGES)
        .repartitionById(num_shards, F.col("shard").cast("int"))
        .sortWithinPartitions("shard", "first_term")
        .mapInArrow(partial(_merge_postings, min_documents), _FREQUENCIES)
    )


def heap_merge(pages: Iterable[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge sorted, non-empty pages by term and language. Pages must be ordered by first term.

    Unlike ``heapq.merge``, this opens each page lazily, as the merge approaches its first term.
    """
    heap: list[tuple] = []

    def drain(upper_bound: bytes | None) -> Iterator[Entry]:
        while heap and (upper_bound is None or heap[0][0] < upper_bound):
            _, _, page_index, entry, page = heap[0]
            yield entry
            if entry := next(page, None):
                heapq.heapreplace(heap, (entry[0], entry[1], page_index, entry, page))
            else:
                heapq.heappop(heap)

    for page_index, page in enumerate(pages):
        first_entry = next(page)
        yield from drain(first_entry[0])
        heapq.heappush(
            heap, (first_entry[0], first_entry[1], page_index, first_entry, page)
        )
    yield from drain(None)


class _PostingsBlock:
    """Postings buffered since the last spill.

    A key packs the term index into its high 32 bits and the (lang, source) group into its low 32.
    """

    def __init__(self) -> None:
        self.size = 0
        self._groups: dict[tuple[str, str], int] = {}
        self._terms: list[pa.Array] = []
        self._postings: list[list[np.ndarray]] = []

    def add(self, batch: pa.RecordBatch) -> None:
        data, offsets = Ragged.from_arrow(pc.ascii_lower(batch["text"]))
        spans = find_runs(translate(data, _IS_TERM_BYTE), offsets)
        if not len(spans.starts):
            return
        terms, codes = distinct(data, spans)
        group_keys = zip(batch["lang"].to_pylist(), batch["source"].to_pylist())
        group_ids = np.array(
            [self._groups.setdefault(key, len(self._groups)) for key in group_keys]
        )
        term_indices = codes.astype(np.int64) + sum(map(len, self._terms))
        term_doc_keys, counts = np.unique(
            term_indices << 32 | offsets_to_row_indices(spans.offsets),
            return_counts=True,
        )
        keys = term_doc_keys & ~_LOW_HALF | group_ids[term_doc_keys & _LOW_HALF]
        self._postings.append(sum_by_key(keys, counts, np.ones_like(counts)))
        self._terms.append(terms)
        self.size += terms.nbytes + sum(column.nbytes for column in self._postings[-1])

    def spill(self, shards: int) -> pa.RecordBatch:
        """Sort the postings by shard, term, language and source, and split them into pages."""
        terms = pa.concat_arrays(self._terms).dictionary_encode()
        term_shards = (
            np.array([*map(xxh32_intdigest, _to_pylist(terms.dictionary))]) % shards
        )
        term_order = pc.sort_indices(terms.dictionary).to_numpy()
        order = term_order[np.argsort(term_shards[term_order], kind="stable")]
        group_keys = sorted(self._groups)
        term_ranks = np.argsort(order)[terms.indices]
        group_ranks = np.argsort([self._groups[key] for key in group_keys])

        keys, *metrics = map(np.concatenate, zip(*self._postings))
        keys = term_ranks[keys >> 32] << 32 | group_ranks[keys & _LOW_HALF]
        keys, counts, doc_counts = sum_by_key(keys, *metrics)
        term_ids = order[keys >> 32]
        group_ids = keys & _LOW_HALF
        langs, sources = map(pa.array, zip(*group_keys))
        entry_offsets = group_offsets(
            term_ids, langs.dictionary_encode().indices.to_numpy()[group_ids]
        )
        entry_starts = entry_offsets[:-1]
        entry_shards = term_shards[term_ids[entry_starts]]
        page_offsets = group_offsets(entry_shards, entry_starts // _PAGE_POSTINGS)
        entry_terms = terms.dictionary.take(term_ids[entry_starts]).cast(pa.binary())
        list_columns = {
            "terms": Ragged(entry_terms, page_offsets),
            "langs": Ragged(langs.take(group_ids[entry_starts]), page_offsets),
            "documents": Ragged(
                np.add.reduceat(doc_counts, entry_starts), page_offsets
            ),
            "lengths": Ragged(np.diff(entry_offsets), page_offsets),
            "sources": Ragged(sources.take(group_ids), entry_offsets[page_offsets]),
            "counts": Ragged(counts, entry_offsets[page_offsets]),
        }
        key_columns = {
            "shard": entry_shards[page_offsets[:-1]],
            "first_term": entry_terms.take(page_offsets[:-1]),
        }
        return pa.record_batch(
            key_columns | {name: rows.to_lists() for name, rows in list_columns.items()}
        )


def _build_inverted_index(shards: int, block_bytes: int, batches: Batches) -> Batches:
    block = _PostingsBlock()
    for batch in split_text_batches(batches):
        block.add(batch)
        if block.size >= block_bytes:
            yield block.spill(shards)
            block = _PostingsBlock()
    if block.size:
        yield block.spill(shards)


def _merge_postings(min_documents: int, batches: Batches) -> Batches:
    pages = (page for batch in batches for page in batch.to_struct_array())
    shards = (
        shard_pages
        for _, shard_pages in groupby(pages, lambda page: page["shard"].as_py())
    )
    merged = (
        row
        for shard_pages in shards
        for row in _aggregate_entries(heap_merge(map(_iter_entries, shard_pages)))
    )
    filtered = (row for row in merged if row[2] >= min_documents)
    while rows := list(islice(filtered, _TERMS_PER_BATCH)):
        langs, terms, doc_counts, counts = zip(*rows)
        yield pa.record_batch(
            {
                "lang": langs,
                "term": pa.array(terms, pa.string()),
                "documents": doc_counts,
                "total": [sum(source_counts.values()) for source_counts in counts],
                "counts": pa.array(counts, pa.map_(pa.string(), pa.int64())),
            }
        )


def _iter_entries(page: pa.StructScalar) -> Iterator[Entry]:
    terms, langs, doc_counts, lengths, sources, counts = (
        _to_pylist(page[name].values)
        for name in ("terms", "langs", "documents", "lengths", "sources", "counts")
    )
    slices = [
        slice(*bounds) for bounds in pairwise(lengths_to_offsets(lengths).tolist())
    ]
    return zip(
        terms,
        langs,
        doc_counts,
        (sources[x] for x in slices),
        (counts[x] for x in slices),
    )


def _aggregate_entries(
    entries: Iterator[Entry],
) -> Iterator[tuple[str, bytes, int, dict[str, int]]]:
    for (term, lang), group in groupby(entries, itemgetter(0, 1)):
        total_docs, source_counts = 0, defaultdict(int)
        for _, _, doc_count, sources, counts in group:
            total_docs += doc_count
            for source, count in zip(sources, counts):
                source_counts[source] += count
        yield lang, term, total_docs, source_counts


def _to_pylist(array: pa.Array) -> list:
    """Like ``to_pylist``, but without creating an intermediate Arrow scalar per value."""
    return array.to_numpy(zero_copy_only=False).tolist()
