import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import divergence, queries, queries_sql, term_index
from tallyhouse.llm.tasks import MAX_BATCH_BYTES
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ask,
    make_df,
    random_text,
    add_conflicting_columns,
)
from tests.support.datasets import assert_same_rows


def extract_terms(text):
    return re.findall(
        r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def plain(rows, min_documents, top_terms=10, scale=1):
    """Yield reference audit rows from a dense source-term table, multiplying counts by ``scale``."""
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        counts[lang or ""][source or ""].update(extract_terms(text))
        doc_freqs[lang or ""].update(set(extract_terms(text)))

    def smoothed_distribution(lang, term_counts):
        vocabulary = [
            term for term, count in doc_freqs[lang].items() if count >= min_documents
        ]
        total = sum(term_counts[term] * scale + 2 for term in vocabulary)
        return {
            term: 1 + 10**9 * (term_counts[term] * scale + 2) // total
            for term in vocabulary
        }

    def term_divergences(p, q):
        return {term: (p[term] - q[term]) ** 2 // (p[term] + q[term]) for term in p}

    for lang, sources in counts.items():
        q = smoothed_distribution(lang, sum(sources.values(), Counter()))
        by_source = {
            source: smoothed_distribution(lang, term_counts)
            for source, term_counts in sources.items()
        }
        for source, p in by_source.items():
            pairs = {
                x: sum(term_divergences(p, by_source[x]).values())
                for x in sources
                if x != source
            }
            terms = {
                x: score
                for x, score in term_divergences(p, q).items()
                if sources[source][x] and p[x] > q[x]
            }
            for part, scores, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(scores, key=lambda item: (-scores[item], item.encode()))
                for rank, item in enumerate(ranked[:limit], 1):
                    yield lang, source, part, item, scores[item], rank


@pytest.fixture(scope="module")
def skewed_rows():
    """Return synthetic documents from many sources, with a third coming from a single source."""
    rng = random.Random(11)
    words = random_text(1, 400).split()
    weights = [1 / (n + 1) for n in range(400)]
    texts = (" ".join(rng.choices(words, weights, k=n % 40)) for n in range(300))
    return [
        (n, text, "ab"[n % 5 > 0], f"s{n % 3 and n % 17}")
        for n, text in enumerate(texts)
    ]


def test_source_divergence_matches_sql(spark, usual_dir):
    actual = queries.source_divergence(spark, usual_dir).collect()
    assert_same_rows(actual, ask(usual_dir, queries_sql.SOURCE_DIVERGENCE))
    assert {row.part for row in actual} == {"pair", "term"}


def test_small_block_page_and_batch_sizes_do_not_affect_results(
    spark, skewed_rows, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    monkeypatch.setattr(term_index, "_PAGE_POSTINGS", 4)
    monkeypatch.setattr(divergence, "_PAIRS_AT_ONCE", 9)
    actual = divergence.audit_sources(
        make_df(session, skewed_rows), 5, 3, block_bytes=8000
    ).collect()
    assert_same_rows(actual, plain(skewed_rows, 5, 3))


def test_handles_edge_cases_ties_and_groups_without_terms(spread):
    rows = [
        (*row, [None, "", "xx"][n % 3], [None, "s"][n % 2])
        for n, row in enumerate(EDGE_CASE_ROWS)
    ]
    # The fullwidth letter sorts before the emoji in UTF-8, but after it in UTF-16.
    rows += [
        (30, "😀 Ａ É é Z_z9z", "tie", "own"),
        (31, "else " * 9, "tie", "other"),
    ] * 2
    rows += [
        (32, "12", "tie", "😀"),
        (33, None, "tie", "Ａ"),
        (34, "alone", "solo", "s"),
    ]
    rows += [(35, "once", "bare", "s"), (36, "", "bare", "t")]
    rows += [(37, random_text(4, 1000) * (MAX_BATCH_BYTES // 3000), "xx", "long")]
    actual = divergence.audit_sources(
        add_conflicting_columns(make_df(spread, rows)), min_documents=2
    ).collect()
    assert_same_rows(actual, plain(rows, 2))
    ranked_terms = sorted(
        (row for row in actual if row[:3] == ("tie", "own", "term")),
        key=lambda x: x.rank,
    )
    assert [row.item for row in ranked_terms] == ["z", "É", "é", "Ａ", "😀"]
    assert ("bare", "s", "pair", "t", 0, 1) in actual


def test_counts_in_the_trillions_do_not_lose_precision(spark, skewed_rows, monkeypatch):
    docs = make_df(spark, skewed_rows)
    scale = 10**12 + 1
    counts = F.transform_values("counts", lambda _, count: count * scale)
    scaled_df = term_index.term_frequencies(docs, 10).withColumns(
        {"counts": counts, "total": F.col("total") * scale}
    )
    monkeypatch.setattr(term_index, "term_frequencies", lambda *_: scaled_df)
    assert_same_rows(
        divergence.audit_sources(docs).collect(), plain(skewed_rows, 10, scale=scale)
    )


@given(
    st.lists(
        st.sets(st.tuples(st.binary(max_size=1), st.sampled_from("ab"))), max_size=5
    )
)
def test_heap_merge_sorts_with_bounded_open_pages_per_run(runs):
    def read_page(page):
        open_pages.append(page)
        assert len(open_pages) <= 2 * len(runs) + 1
        yield from page
        open_pages.remove(page)

    pages = [
        sorted(run)[start : start + 3]
        for run in runs
        for start in range(0, len(run), 3)
    ]
    open_pages = []
    merged = term_index.heap_merge(
        map(read_page, sorted(pages, key=lambda page: page[0][0]))
    )
    assert list(merged) == sorted(entry for run in runs for entry in run)
