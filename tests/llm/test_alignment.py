import struct
from collections import Counter
from hashlib import sha256
from itertools import accumulate
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm import alignment, queries, vocabularies
from tallyhouse.llm.tasks import MAX_BATCH_BYTES, PerWorker
from tallyhouse.llm.tokenising import BYTE_VOCABULARY, PIECE_VOCABULARY, tokenizer_file
from tallyhouse.session import materialise
from tests.llm.support import EDGE_CASE_ROWS, make_df, random_text, write_tables
from tests.support.datasets import assert_same_rows

EDGE_CASE_ALIGNMENT_TEXTS = [
    " ",
    "  two  spaces ,\n\n  and\ttabs \r\n",
    "a\u2581mark that SentencePiece reads as a space",
    "<s> </s> <unk> <0x41> <|endoftext|>",
    "\ufeff\ufffd\x00\xa0\xad ﬁ 👩‍👩‍👧 𐍈 ขอบคุณ",
]


class ReferenceAligner:
    """Reference token-by-token alignment, using both tokenizer libraries on unsplit texts."""

    def __init__(self):
        self.a = Tokenizer.from_file(tokenizer_file(BYTE_VOCABULARY))
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=tokenizer_file(PIECE_VOCABULARY))

    def piece(self, token_id):
        piece = self.b.id_to_piece(token_id)
        is_byte = len(piece) == 6 and piece.startswith("<0x")
        return (
            bytes.fromhex(piece[3:5])
            if is_byte
            else piece.replace("\u2581", " ").encode()
        )

    def groups(self, text):
        if (
            not text
            or b"".join(map(self.piece, self.b.encode(text))) != f" {text}".encode()
        ):
            return []
        a = self.a.encode(f" {text}", add_special_tokens=False)
        b = self.b.encode(text)
        # Byte-level token strings use one character per byte.
        a_ends = dict(zip(accumulate(map(len, a.tokens)), a.ids))
        b_ends = dict(zip(accumulate(len(self.piece(token_id)) for token_id in b), b))
        groups = [([], [])]
        for end in sorted(a_ends.keys() | b_ends.keys()):
            for side, ends in zip(groups[-1], (a_ends, b_ends)):
                if end in ends:
                    side.append(ends[end])
            if end in a_ends and end in b_ends:
                groups.append(([], []))
        return groups[:-1]

    def report(self, rows):
        aligned = [(doc_id, self.groups(text)) for doc_id, text in rows]
        counts = Counter((a[-1], b[-1]) for _, groups in aligned for a, b in groups)
        max_counts = {b: count for (_, b), count in reversed(counts.most_common())}
        for doc_id, groups in aligned:
            token_counts = [
                sum(len(group[side]) for group in groups) for side in (0, 1)
            ]
            links = [(counts[a[-1], b[-1]], max_counts[b[-1]]) for a, b in groups]
            scores = sum(count == best for count, best in links), sum(
                count for count, _ in links
            )
            digest = (
                sha256(format_groups(groups).encode()).hexdigest() if groups else ""
            )
            yield doc_id, *token_counts, len(groups), len(links), *scores, digest


def format_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


@pytest.fixture(scope="module")
def plain():
    return ReferenceAligner()


@pytest.fixture(scope="module")
def both(spark):
    a_path, b_path = map(tokenizer_file, (BYTE_VOCABULARY, PIECE_VOCABULARY))
    return vocabularies.load_byte_level(spark, a_path), vocabularies.load_sentencepiece(
        spark, b_path
    )


def test_alignment_matches_reference(spark, small_dir, plain):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    expected = plain.report(zip(docs["doc_id"], docs["text"]))
    assert_same_rows(queries.token_alignment(spark, small_dir).collect(), expected)


def test_edge_cases_and_oversized_text_match_reference(
    spread, tmp_path, plain, monkeypatch
):
    monkeypatch.setattr(alignment, "_LINKS_AT_ONCE", 10)
    long_text = random_text(5, 1000) * 700
    rows = [*EDGE_CASE_ROWS, (30, long_text), *enumerate(EDGE_CASE_ALIGNMENT_TEXTS, 31)]
    actual = queries.token_alignment(
        spread, write_tables(tmp_path, documents=rows)
    ).collect()
    assert_same_rows(actual, plain.report(rows))
    assert len(long_text) > MAX_BATCH_BYTES and (33, 0, 0, 0, 0, 0, 0, "") in actual


def test_alignment_adds_ids_groups_and_links_and_preserves_other_columns(
    odd, both, plain
):
    conflicting_df = odd.withColumns(
        dict.fromkeys(["groups", "links", "n_best"], F.lit("other"))
    )
    rows = alignment.score_links(
        materialise(alignment.align_tokens(conflicting_df, *both))
    ).collect()
    assert_same_rows((row[:2] for row in rows), EDGE_CASE_ROWS)
    for row in rows:
        groups = plain.groups(row.text)
        assert (
            row.groups == format_groups(groups)
            and row["a.b"] == "other"
            and row.n_best <= len(groups)
        )
        for side, prefix in enumerate("ab"):
            assert row[f"{prefix}_ids"] == [
                token_id for group in groups for token_id in group[side]
            ]
        assert list(struct.iter_unpack("<HH", row.links)) == [
            (a[-1], b[-1]) for a, b in groups
        ]


def test_tied_pairs_are_all_marked_best_and_linked_tokens_match_by_suffix(spark, both):
    docs = make_df(
        spark,
        list(enumerate(["15", "15", "25", "25", "35", EDGE_CASE_ALIGNMENT_TEXTS[-1]])),
    )
    a_tokens, b_tokens = (
        vocabulary.get().token_bytes.to_pylist() for vocabulary in both
    )
    counts = alignment.count_pairs(alignment.align_tokens(docs, *both)).collect()
    pairs = {
        (a_tokens[a_id], b_tokens[b_id]): tuple(stats) for a_id, b_id, *stats in counts
    }
    assert all(x.endswith(y) or y.endswith(x) for x, y in pairs)
    linked_to_five = {x: stats for (x, y), stats in pairs.items() if y == b"5"}
    assert linked_to_five == {b" 15": (2, True), b" 25": (2, True), b" 35": (1, False)}


def test_links_support_ids_wider_than_16_bits(spark, both):
    def encode(texts):
        return pa.array(
            [[70_000 + x for x in f" {text}".encode()] for text in texts], ids_type
        )

    ids_type = pa.list_(pa.int32())
    token_bytes = pa.array([b""] * 70_000 + [bytes([byte]) for byte in range(256)])
    large_vocab = PerWorker.holding(spark, vocabularies.Vocabulary(encode, token_bytes))
    counts = alignment.count_pairs(
        alignment.align_tokens(make_df(spark, [(1, "a a")]), large_vocab, both[1])
    )
    assert counts.select("a_id", "count").collect() == [(70_000 + ord("a"), 2)]


def test_input_with_no_tokens_scores_zero(spark, both):
    # The last text is deliberately invalid UTF-8.
    docs = spark.sql("VALUES (string(NULL)), (''), (string(X'61FF')) AS docs(text)")
    scored_df = alignment.score_links(alignment.align_tokens(docs, *both)).drop("text")
    assert scored_df.collect() == [([], [], "", b"", 0, 0, 0)] * 3


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(min_size=1) | st.text(" \n\r\t\u2581.:(/'asTé×ß5", min_size=1),
        min_size=1,
    )
)
def test_cached_fragments_match_full_text_encoding(both, plain, texts):
    a_ids, b_ids = (
        vocabulary.get().encode(pa.array(texts)).to_pylist() for vocabulary in both
    )
    assert a_ids == [
        plain.a.encode(f" {text}", add_special_tokens=False).ids for text in texts
    ]
    assert b_ids == plain.b.encode(texts, num_threads=1)


@settings(deadline=None, max_examples=100)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=4), st.integers(1, 5))
def test_groups_are_independent_of_chunk_size(both, plain, texts, chunk_size):
    text_array = pa.array(texts, pa.string())
    sides = [
        alignment._Side.encode(text_array, vocabulary.get()) for vocabulary in both
    ]
    with mock.patch.multiple(
        alignment, _TOKENS_PER_JOIN=chunk_size, _LINKS_AT_ONCE=chunk_size
    ):
        groups = alignment._align_batch(text_array, *sides).field("groups")
    assert groups.to_pylist() == [format_groups(plain.groups(text)) for text in texts]


def test_falls_back_to_full_text_when_a_piece_spans_fragments(plain, monkeypatch):
    monkeypatch.setattr(
        vocabularies, "_piece_bytes", lambda _, n: plain.piece(n) if n else b"a b"
    )
    monkeypatch.setattr(vocabularies, "TextEncoder", None)
    vocabulary = vocabularies._build_sentencepiece(plain.b.serialized_model_proto())
    assert vocabulary.encode(
        pa.array(EDGE_CASE_ALIGNMENT_TEXTS)
    ).to_pylist() == plain.b.encode(EDGE_CASE_ALIGNMENT_TEXTS)
