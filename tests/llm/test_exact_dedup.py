from hashlib import sha256
from itertools import pairwise, product
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.llm import exact_dedup, queries, queries_sql
from tallyhouse.llm.exact_dedup import ChunkingConfig
from tests.llm.support import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, ask, make_df, random_text
from tests.support.datasets import assert_same_rows, executed_plan


def expected_dedup_rows(rows):
    for doc_id, text in rows:
        group = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in group if other_id is not None), default=None
        )
        digest = sha256((text or "").encode()).hexdigest()
        yield doc_id, keep_id, len(group), doc_id == keep_id, digest


def test_exact_duplicates_match_sql_without_python_udfs(spark, usual_dir):
    result_df = queries.exact_copies(spark, usual_dir)
    assert_same_rows(result_df.collect(), ask(usual_dir, queries_sql.EXACT_DUPLICATES))
    docs = make_df(spark, [(1, "a")])
    for df in (
        result_df,
        exact_dedup.build_chunk_recipes(docs),
        exact_dedup.chunks(docs),
    ):
        assert "Python" not in executed_plan(df) and "Arrow" not in executed_plan(df)


def test_chunking_runs_once_without_udfs_and_cleans_up_temp_files(odd, monkeypatch):
    plans = {}
    original_write = DataFrameWriter.parquet

    def record_plan(writer, path, **options):
        plans[path] = executed_plan(writer._df)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan)
    result_df = exact_dedup.find_exact_duplicates(odd)
    (chunk_dir,) = (path for path, plan in plans.items() if "split(" in plan)
    assert not Path(chunk_dir).exists()
    assert not any("EvalPython" in plan or "Arrow" in plan for plan in plans.values())
    assert_same_rows(result_df.collect(), expected_dedup_rows(EDGE_CASE_ROWS))


def test_empty_input_returns_no_rows(odd):
    assert exact_dedup.find_exact_duplicates(odd.limit(0)).isEmpty()


def test_returns_one_result_per_edge_case_row(odd):
    assert_same_rows(
        exact_dedup.find_exact_duplicates(odd).collect(),
        expected_dedup_rows(EDGE_CASE_ROWS),
    )


def test_drop_duplicates_keeps_one_row_per_text_and_all_columns(odd):
    deduped_df = exact_dedup.drop_exact_duplicates(odd)
    assert deduped_df.columns == odd.columns
    expected = {
        row
        for row, dedup_row in zip(EDGE_CASE_ROWS, expected_dedup_rows(EDGE_CASE_ROWS))
        if dedup_row[3]
    }
    assert_same_rows((row[:2] for row in deduped_df.collect()), expected)


def test_hash_collisions_and_reordered_chunks_cause_no_false_duplicates(spread):
    rows = list(
        enumerate(
            [
                "ab cd ",
                "cd ab ",
                *(random_text(n % 40, 3) for n in range(60)),
                *["hot"] * 90,
            ]
        )
    )
    config = ChunkingConfig(mean_words=1, max_bytes=3, fingerprint_bits=1)
    assert_same_rows(
        exact_dedup.find_exact_duplicates(make_df(spread, rows), config).collect(),
        expected_dedup_rows(rows),
    )


@pytest.fixture(scope="module")
def chunked(spark):
    texts = [*EDGE_CASE_TEXTS, f"a new opening {EDGE_CASE_TEXTS[-1]}"]
    chunks_by_doc = [[] for _ in texts]
    for row in (
        exact_dedup.chunks(make_df(spark, list(enumerate(texts))))
        .sort("position")
        .collect()
    ):
        chunks_by_doc[row.doc_id].append(bytes(row.content))
    return texts, chunks_by_doc


def test_chunks_respect_max_bytes_and_reconstruct_text(chunked):
    for text, chunks in zip(*chunked):
        assert b"".join(chunks).decode() == (text or "")
        assert max(map(len, chunks)) <= ChunkingConfig.max_bytes


def test_chunk_boundaries_are_shift_resistant(chunked):
    *_, original, shifted = chunked[1]
    assert len(original) > 50 and original[1:] == shifted[1:]


@pytest.mark.parametrize("letters", ["abcdefgh", "абвгдежз", "01234012"])
def test_chunks_split_on_phrase_boundaries_and_match_target_mean_size(spark, letters):
    text = random_text(1, 60_000).translate(str.maketrans("abcdefgh", letters))
    rows = exact_dedup.chunks(make_df(spark, [(1, text)])).sort("position").collect()
    chunks = [bytes(row.content).decode() for row in rows]
    assert all(
        chunk.endswith(f"{next_chunk[0]} ") for chunk, next_chunk in pairwise(chunks)
    )
    assert 60_000 / len(chunks) == pytest.approx(ChunkingConfig.mean_words, rel=0.25)


def test_single_phrase_chunks_handle_edge_cases_and_whitespace(spark):
    # Synthetic input: every short string made of a letter, an emoji, a space and a newline.
    texts = (
        "".join(chars) for size in range(6) for chars in product("a😀 \n", repeat=size)
    )
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(texts, 100),
        (None, "a a"),
        *[(30, "a a a ")] * 2,
    ]
    result_df = exact_dedup.find_exact_duplicates(
        make_df(spark, rows), ChunkingConfig(mean_words=1)
    )
    assert_same_rows(result_df.collect(), expected_dedup_rows(rows))
