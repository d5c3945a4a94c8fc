"""Corpus pipeline tests. All texts and credentials are synthetic."""

import zlib

import numpy as np
import pytest

import corpus_pipeline
from tallyhouse.llm import packing, queries
from tallyhouse.llm.tokenising import WORD_VOCABULARY, tokenizer_file
from tallyhouse.session import materialise, run_concurrently
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_df,
    reference_token_ids,
    random_text,
    add_conflicting_columns,
    write_tables,
)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("corpus"), documents=[], labels=[], embeddings=[]
    )


def test_each_stage_consumes_previous_stage_output(spark):
    long_text = random_text(1, 3000)
    secret_text = f"{random_text(2, 50)} password=made-up-1"
    texts = [
        None,
        "12 34",
        long_text,
        long_text,
        f"{long_text} more",
        secret_text,
        random_text(3, 50),
    ]
    docs = make_df(
        spark, [(n, text, "xx", "web", len(text or "")) for n, text in enumerate(texts)]
    )
    ids_by_stage, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        redacted_df = docs.filter(
            "text LIKE '%password=[REDACTED]' AND n_chars = length(text)"
        )
        docs = materialise(stage(spark, docs, "unused"))
        ids_by_stage.append(sorted({row.doc_id for row in docs.collect()}))
    assert ids_by_stage == [
        [2, 3, 4, 5, 6],
        [3, 4, 5, 6],
        [3, 5, 6],
        [3, 5, 6],
        [3, 5, 6],
    ]
    assert redacted_df.count() == 1 and "sequence_id" in docs.columns


def test_unlabelled_edge_case_rows_are_redacted_and_tokenised(spread):
    rows = [*EDGE_CASE_ROWS, (30, "password=made-up-1 for now")]
    docs = add_conflicting_columns(make_df(spread, rows))
    for _, stage in corpus_pipeline.STAGES:
        stage_input, docs = docs, materialise(stage(spread, docs, "unused"))
    texts = [row.text for row in stage_input.collect()]
    removed_texts = {None, "", " \t\r\n\v\f", "one", "one ", rows[-1][1]}
    assert sorted(texts) == sorted(
        {x for _, x in rows} - removed_texts | {"password=[REDACTED] for now"}
    )

    sequences = dict(packing.concat_pieces(docs).collect())
    actual = []
    for piece in docs.collect():
        ids = sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
        assert zlib.crc32(ids) == piece.ids_crc32
        actual.append(np.frombuffer(ids, "<u4").tolist())
    expected_ids = [
        [*ids, 1] for ids in reference_token_ids(tokenizer_file(WORD_VOCABULARY), texts)
    ]
    assert sorted(actual) == sorted(
        x[n : n + 4096] for x in expected_ids for n in range(0, len(x), 4096)
    )


def test_sequences_round_trip_through_parquet(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, documents=[(1, "a text", "xx"), (2, "a text", "xx")]
    )
    corpus_pipeline.write_sequences(spark, data_dir, f"{data_dir}/sequences")
    ((_, ids),) = spark.read.parquet(f"{data_dir}/sequences").collect()
    (expected,) = reference_token_ids(tokenizer_file(WORD_VOCABULARY), ["a text"])
    assert np.frombuffer(ids, "<u4").tolist() == [*expected, 1]


def test_empty_tables_return_no_rows(spark, empty_dir):
    jobs = [
        corpus_pipeline.run,
        queries.quality_scores,
        queries.exact_copies,
        queries.language_model_scores,
        queries.packed_sequences,
        queries.secret_findings,
        queries.near_copies,
        queries.near_vectors,
        queries.languages,
        queries.token_round_trip,
        queries.stored_tokens,
        queries.token_alignment,
        queries.deduplicated_lines,
        queries.source_divergence,
    ]
    assert (
        run_concurrently(spark, lambda job: job(spark, empty_dir).collect(), jobs)
        == [[]] * 14
    )
