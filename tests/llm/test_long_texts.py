"""Test that texts exceeding the batch size limit are not truncated. All texts are synthetic."""

import struct
import zlib
from hashlib import sha256

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.tasks import MAX_BATCH_BYTES
from tallyhouse.llm.tokenising import BYTE_VOCABULARY, WORD_VOCABULARY, tokenizer_file
from tests.llm.support import reference_token_ids, write_tables
from tests.llm.test_simhash import fingerprint

ENGLISH = "notwithstanding everything "
GERMAN = "zwischenzeitlich geschäftsführungsverträge "
LONG_PREFIX = ENGLISH * (MAX_BATCH_BYTES // len(ENGLISH) + 1)
# The password is a dummy test value.
LONG_TEXT = f"{LONG_PREFIX}{GERMAN * 50}password = n0t-a-real-one"
TEXTS = [LONG_TEXT, ENGLISH, GERMAN]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rows = [*zip(range(3), TEXTS, [None, "en", "de"])]
    return write_tables(tmp_path_factory.mktemp("long"), documents=rows)


@pytest.fixture(scope="module")
def word_ids():
    return reference_token_ids(tokenizer_file(WORD_VOCABULARY), [LONG_TEXT])[0]


def checksum(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_exact_dedup_distinguishes_texts_by_last_character(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, documents=[(0, LONG_TEXT), (1, LONG_TEXT[:-1] + "!"), (2, LONG_TEXT)]
    )
    rows = sorted(queries.exact_copies(spark, data_dir).collect())
    assert [row.keep_id for row in rows] == [2, 1, 2]


def test_simhash_fingerprint_uses_all_shingles(spark, tmp_path):
    text = LONG_PREFIX + "x " * 2 * LONG_PREFIX.count(" ")
    (row,) = queries.near_copies(
        spark, write_tables(tmp_path, documents=[(0, text)])
    ).collect()
    assert int(row.fingerprint, 16) == fingerprint(text) != fingerprint(LONG_PREFIX)


def test_detects_trailing_secret_with_correct_offsets(spark, folder):
    row = min(queries.secret_findings(spark, folder).collect())
    assert (
        row.n_assign == 1
        and f"assign:{LONG_TEXT.index('password')}:{len(LONG_TEXT)}" in row.spans
    )


def test_trailing_language_change_creates_new_span(spark, tmp_path):
    examples = [(n, *[(ENGLISH, "en"), (GERMAN, "de")][n % 2]) for n in range(1, 20)]
    data_dir = write_tables(
        tmp_path, documents=[(0, LONG_PREFIX + GERMAN * 50), *examples]
    )
    row = min(queries.languages(spark, data_dir).collect())
    assert (row.lang_pred, row.n_spans) == ("en", 2)


def test_encoding_matches_reference_tokenizer(spark, folder, word_ids):
    row = min(queries.token_round_trip(spark, folder).collect())
    assert row.ids_sha256 == sha256(" ".join(map(str, word_ids)).encode()).hexdigest()


def test_packing_includes_every_piece(spark, folder, word_ids):
    pieces = sorted(
        queries.packed_sequences(spark, folder).filter("doc_id = 0").collect()
    )
    ids = [*word_ids, 1]
    expected = [
        checksum(ids[start : start + 4096]) for start in range(0, len(ids), 4096)
    ]
    assert [piece.ids_crc32 for piece in pieces] == expected


def test_token_files_round_trip_all_ids(spark, folder):
    rows = sorted(queries.stored_tokens(spark, folder).collect())
    expected = [
        [*ids, 2] for ids in reference_token_ids(tokenizer_file(BYTE_VOCABULARY), TEXTS)
    ]
    assert [row.ids_crc32 for row in rows] == [*map(checksum, expected)]
    assert rows[1].start == len(expected[0])
