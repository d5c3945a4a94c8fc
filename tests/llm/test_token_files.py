import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest

from tallyhouse.llm import dac, queries, token_files
from tallyhouse.llm.tokenising import BYTE_VOCABULARY, tokenizer_file
from tests.llm.support import EDGE_CASE_ROWS, ask, make_df, reference_token_ids
from tests.support.datasets import assert_same_rows


def write(docs, output_dir):
    tokenizer_path = tokenizer_file(BYTE_VOCABULARY)
    token_files.write_tokens(
        docs, str(output_dir), tokenizer_path, end_id=2, shard_tokens=10
    )


@pytest.fixture(scope="module")
def folder(odd, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens") / "with space"
    write(odd, output_dir)
    return str(output_dir)


@pytest.mark.parametrize("widths", [dac.CHUNK_WIDTHS, (8, 8, 8, 8), (1, 30, 1)])
@pytest.mark.parametrize("count", [0, 1, 511, 512, 3000])
def test_dac_round_trips_by_index_and_range(widths, count):
    rng = np.random.default_rng(count)
    values = rng.integers(2**32, size=count) >> rng.integers(33, size=count)
    sequence = dac.DacSequence(dac.encode(values, widths))
    indices = rng.permutation(count)
    assert len(sequence) == count and (sequence.at(indices) == values[indices]).all()
    for start, stop in [(0, count), *np.sort(rng.integers(count + 1, size=(20, 2)))]:
        assert sequence.between(start, stop).tolist() == values[start:stop].tolist()


def test_dac_compresses_small_values_and_rejects_invalid_input():
    encoded = dac.encode(np.array([5] * 9000 + [50_000] * 1000))
    assert encoded.nbytes * 8 < 12 * 10_000
    with pytest.raises(IndexError):
        dac.DacSequence(encoded).at([10_000])
    with pytest.raises(ValueError, match="not as long"):
        dac.DacSequence(encoded[:-1])
    with pytest.raises(ValueError, match="more than the 8 bits"):
        dac.encode(np.array([256]), (4, 4))


def test_documents_are_stored_in_doc_id_order(spark, small_dir):
    doc_ids, texts = zip(
        *ask(small_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id")
    )
    token_ids = reference_token_ids(tokenizer_file(BYTE_VOCABULARY), texts)
    lengths = [len(row) + 1 for row in token_ids]
    checksums = [zlib.crc32(np.array([*row, 2], "<u4")) for row in token_ids]
    expected = zip(doc_ids, accumulate(lengths, initial=0), lengths, checksums)
    assert_same_rows(queries.stored_tokens(spark, small_dir).collect(), expected)


def test_edge_case_rows_span_shards_and_support_random_access(spread, folder):
    rows = token_files.read_documents(spread, folder).orderBy("start").collect()
    doc_ids, texts = zip(*(row for row in EDGE_CASE_ROWS if row[0] is not None))
    token_ids = reference_token_ids(tokenizer_file(BYTE_VOCABULARY), texts)
    expected = zip(doc_ids, (np.array([*row, 2], "<u4").tobytes() for row in token_ids))
    assert_same_rows(((row.doc_id, row.ids) for row in rows), expected)
    assert [row.doc_id for row in rows] == sorted(doc_ids)
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(row.ids) // 4 for row in rows[:-1]),
    ]
    assert len(list(Path(folder).glob("shards/*.dac"))) > 3

    stream = np.frombuffer(b"".join(row.ids for row in rows), "<u4")
    valid_positions = [*range(100), *range(100, len(stream) - 1, 997), len(stream) - 1]
    positions_df = make_df(
        spread,
        [(x,) for x in [*valid_positions, 0, -1, None, len(stream)]],
        "position bigint",
    )
    assert_same_rows(
        token_files.lookup_tokens(positions_df, folder).collect(),
        zip(valid_positions, stream[valid_positions]),
    )


def test_write_fails_if_output_already_exists(odd, folder):
    with pytest.raises(FileExistsError):
        write(odd, folder)
