"""Vocabulary divergence between the sources of a language, and each source's distinctive terms.

Each source assigns every term in its language's vocabulary a smoothed *share*, in parts per
billion. Two shares ``p`` and ``q`` contribute ``(p - q)**2 // (p + q)``, and the sum over all terms
is the triangular discrimination of two sources (Topsoe, 2000). All arithmetic is in integers.

The source-term matrix is sparse, so it is never built in full. Each pair starts from a baseline
distance that assumes every term is unseen in both sources. Each source's count histogram then
corrects for the terms it contains, still assuming they are unseen in the other source. Finally, a
streaming pass over the posting lists corrects for the terms that occur in both.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm import term_index
from tallyhouse.llm.ragged import (
    lengths_to_offsets,
    batch_slices,
    concat_ranges,
    sum_by_key,
)
from tallyhouse.llm.tasks import Batches
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.numbering import add_row_numbers
from tallyhouse.session import materialise

_WHOLE = 1_000_000_000
_PSEUDO_COUNT = 2
_GROUP = ["lang", "source"]
_PAIRS_AT_ONCE = 1 << 19


def audit_sources(
    docs: DataFrame,
    min_documents: int = 10,
    top_terms: int = 10,
    block_bytes: int = term_index.BLOCK_BYTES,
) -> DataFrame:
    """For each ``lang`` and ``source``, rank the other sources and its own distinctive terms.

    A language's vocabulary is the terms that occur in at least ``min_documents`` of its documents.
    Where ``part`` is ``pair``, ``item`` is each other source of the language and ``value`` is the
    distance to it over the vocabulary. Where ``part`` is ``term``, ``item`` is one of the source's
    ``top_terms`` vocabulary terms that are most overrepresented relative to the whole language.
    ``rank`` starts at 1 and orders by descending value, with ties broken by the item's UTF-8 bytes.

    A null text, language or source is treated as empty. Sources without terms are included, and a
    language with an empty vocabulary has distances of 0. Every row counts as a document, including
    duplicates, and each text is read once in full, regardless of length. Other columns are ignored,
    and empty input returns no rows.
    """
    terms = materialise(term_index.term_frequencies(docs, min_documents, block_bytes))
    postings = terms.select(
        "lang", "term", "total", F.explode("counts").alias("source", "count")
    )
    histograms = materialise(
        postings.groupBy(*_GROUP, "count").agg(F.count("*").alias("terms"))
    )
    groups = _groups(term_index.select_labelled_texts(docs), terms, histograms)

    def with_shares(counts: DataFrame) -> DataFrame:
        return lookup(counts, groups, _GROUP).withColumn(
            "p", _smoothed_share(F.col("count"), "size")
        )

    shares = with_shares(postings)
    p = F.col("p")
    q = F.col("q")
    overrepresented = shares.withColumn(
        "q", _smoothed_share(F.col("total"), "lang_size")
    ).filter(p > q)
    term_scores = overrepresented.select(
        *_GROUP, F.col("term").alias("item"), _chi_square_term(p, q).alias("value")
    )
    pairs = _rank_items(
        _pairwise_distances(groups, with_shares(histograms), shares), "pair"
    )
    return pairs.union(
        _rank_items(term_scores, "term").filter(F.col("rank") <= top_terms)
    )


def _groups(texts: DataFrame, terms: DataFrame, histograms: DataFrame) -> DataFrame:
    """Return a numeric id, term totals and the unseen-term share for each language and source."""
    sizes = histograms.groupBy(*_GROUP).agg(
        F.sum(F.col("count") * F.col("terms")).alias("size")
    )
    lang_stats = terms.groupBy("lang").agg(
        F.count("*").alias("kept"), F.sum("total").alias("lang_size")
    )
    groups = texts.select(*_GROUP).distinct().join(sizes, _GROUP, "left")
    group_stats = groups.join(lang_stats, "lang", "left").fillna(0)
    return materialise(
        add_row_numbers(
            group_stats.withColumn("unseen", _smoothed_share(F.lit(0), "size")), "own"
        )
    )


def _pairwise_distances(
    groups: DataFrame, histograms: DataFrame, shares: DataFrame
) -> DataFrame:
    """Return the distance (``value``) from each source to each other (``item``) in its language."""
    other_sources = groups.selectExpr(
        "lang", "source AS item", "own AS other", "unseen AS q"
    )
    p = F.col("p")
    q = F.col("q")
    unseen = F.col("unseen")

    def join_other_sources(df: DataFrame) -> DataFrame:
        pair_key = F.shiftleft(F.least("own", "other"), 32) + F.greatest("own", "other")
        return (
            lookup(df, other_sources, "lang")
            .filter("own != other")
            .withColumn("pair", pair_key)
        )

    correction = F.col("terms") * (_chi_square_term(p, q) - _chi_square_term(unseen, q))
    one_sided_corrections = join_other_sources(histograms).select(
        "pair", correction.alias("correction")
    )
    # A posting list has at most one entry per source, so it is no longer than one source's output.
    posting_lists = shares.groupBy("lang", "term").agg(
        F.collect_list(F.struct("own", p, unseen))
    )
    shared_corrections = posting_lists.drop("lang", "term").mapInArrow(
        _sum_shared_term_corrections, "pair bigint, correction bigint"
    )
    corrections = (
        one_sided_corrections.union(shared_corrections)
        .groupBy("pair")
        .agg(F.sum("correction").alias("correction"))
    )
    distance = F.col("kept") * _chi_square_term(unseen, q) + F.coalesce(
        "correction", F.lit(0)
    )
    pairs = join_other_sources(groups).join(corrections, "pair", "left")
    return pairs.select(*_GROUP, "item", distance.alias("value"))


def _sum_shared_term_corrections(batches: Batches) -> Batches:
    """Sum shared-term corrections by source pair, expanding a bounded number of pairs at a time."""

    def chi_square(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    for (posting_lists,) in (batch.columns for batch in batches):
        source_ids, p, unseen = (
            field.to_numpy() for field in posting_lists.flatten().flatten()
        )
        lengths = posting_lists.value_lengths().to_numpy()
        indices = np.arange(len(source_ids))
        pair_counts = np.repeat(lengths_to_offsets(lengths)[1:], lengths) - indices - 1
        for chunk in batch_slices(pair_counts, _PAIRS_AT_ONCE):
            a = np.repeat(indices[chunk], pair_counts[chunk])
            b = concat_ranges(indices[chunk] + 1, pair_counts[chunk])
            already_counted = (
                chi_square(p[a], unseen[b])
                + chi_square(unseen[a], p[b])
                - chi_square(unseen[a], unseen[b])
            )
            pair_keys = np.minimum(source_ids[a], source_ids[b]) << 32 | np.maximum(
                source_ids[a], source_ids[b]
            )
            sums = sum_by_key(pair_keys, chi_square(p[a], p[b]) - already_counted)
            yield pa.record_batch(sums, ["pair", "correction"])


def _rank_items(scores: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item")
    )
    return scores.select(
        *_GROUP, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def _smoothed_share(count: Column, size: str) -> Column:
    """Return a smoothed share of ``size`` in parts per billion, using decimals to avoid overflow."""
    scaled = (count + _PSEUDO_COUNT).cast("decimal(20,0)") * _WHOLE
    smoothed_size = F.greatest(F.col(size) + _PSEUDO_COUNT * F.col("kept"), F.lit(1))
    return 1 + F.call_function("div", scaled, smoothed_size)


def _chi_square_term(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)
