import json
import random
from functools import cache
from hashlib import sha256
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm import bpe, queries, tokenising
from tallyhouse.llm.tokenising import BYTE_VOCABULARY, WORD_VOCABULARY, tokenizer_file
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ask,
    make_df,
    reference_token_ids,
    random_text,
)
from tests.support.datasets import assert_same_rows

VOCABULARIES = [WORD_VOCABULARY, BYTE_VOCABULARY]
EDGE_CASE_FRAGMENTS = [
    *" \n\t.,!#=' ́ \x1c\x85Σ1",
    "  ",
    "'ll",
    "aaa",
    "the",
    "<|endoftext|>",
]


@cache
def both_codecs(name):
    definition = tokenising.read_tokenizer_json(tokenizer_file(name))
    return bpe.Codec(definition), Tokenizer.from_str(definition)


def test_digests_match_reference_tokenizer(spark, small_dir):
    def digest(text):
        return sha256(text.encode()).hexdigest()

    _, reference = both_codecs(WORD_VOCABULARY)
    expected = []
    for doc_id, text in ask(small_dir, "SELECT doc_id, text FROM documents"):
        ids = reference.encode(text, add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), digest(" ".join(map(str, ids))), digest(decoded))
        )
    assert_same_rows(queries.token_round_trip(spark, small_dir).collect(), expected)


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(database=None, derandomize=True, deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    codec, reference = both_codecs(name)
    ids = codec.encode(pa.array(texts)).to_pylist()
    assert ids == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    ids_to_decode = pa.array([row[1:] for row in ids] + ids, pa.list_(pa.int32()))
    decoded = [
        reference.decode(row, skip_special_tokens=False)
        for row in ids_to_decode.to_pylist()
    ]
    assert codec.decode(ids_to_decode).to_pylist() == decoded


@pytest.mark.parametrize("name", VOCABULARIES)
def test_cached_fragments_match_reference_in_any_order(name):
    rng, (_, reference) = random.Random(1), both_codecs(name)
    encoder = tokenising.build_encoder(
        tokenising.read_tokenizer_json(tokenizer_file(name))
    )
    chars = [
        *map(chr, [*range(0x3100), *range(0xAC00, 0xAD00), *range(0xF900, 0xFC00)])
    ]
    words = [
        "".join(rng.sample([char, *rng.choices(EDGE_CASE_FRAGMENTS, k=2)], 3))
        for char in chars
    ]
    for _ in range(2):
        rng.shuffle(words)
        texts = ["", *(" ".join(words[start::50]) for start in range(50))]
        ids = encoder.encode(pa.array(texts)).to_lists().to_pylist()
        assert ids == [reference.encode(text).ids for text in texts]
    assert encoder.encode(pa.array([""])).to_lists().to_pylist() == [[]]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_long_words_match_reference_in_bounded_merge_rounds(name, monkeypatch):
    rng, (codec, reference) = random.Random(2), both_codecs(name)
    syllables = ["in", "ter", "nation", "al", "o", "ooo", "ha", "haha", "s"]
    alphabets = [ascii_lowercase, "acgt", "ao", "-=", "!?.*", "漢字かな", syllables]
    texts = [
        "".join(rng.choices(x, k=length))
        for x in alphabets
        for length in (5, 400, 20_000)
    ]
    rounds = []
    original_fn = bpe.MergeTable._without_overlaps
    monkeypatch.setattr(
        bpe.MergeTable,
        "_without_overlaps",
        lambda *args: rounds.append(1) or original_fn(*args),
    )
    ids = codec.encode(pa.array(texts)).to_pylist()
    assert ids == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert len(rounds) < 600


def test_merge_enabling_higher_priority_merge_is_applied_sequentially():
    merges = bpe.MergeTable(np.array([[1, 0, 2], [0, 0, 1]], np.int32))
    symbols, words = merges.apply(np.zeros(5, np.int32), np.array([0, 0, 0, 0, 1]))
    assert (symbols.tolist(), words.tolist()) == ([2, 0, 0], [0, 0, 1])


def test_texts_are_not_split_for_context_dependent_pre_tokenizer():
    definition = json.loads(
        tokenising.read_tokenizer_json(tokenizer_file(BYTE_VOCABULARY))
    )
    definition["pre_tokenizer"]["add_prefix_space"] = True
    ids = bpe.Codec(json.dumps(definition)).encode(pa.array(["one,\ntwo"])).to_pylist()
    assert ids == [Tokenizer.from_str(json.dumps(definition)).encode("one,\ntwo").ids]


def test_full_fragment_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(tokenising, "_MEMORY_BYTES", 1000)
    codec, reference = both_codecs(WORD_VOCABULARY)
    for text in (random_text(seed, 200) for seed in range(3)):
        assert codec.encode(pa.array([text])).to_pylist() == [
            reference.encode(text).ids
        ]


def test_edge_case_rows_round_trip(odd):
    path = tokenizer_file(BYTE_VOCABULARY)
    rows = bpe.decode(bpe.encode(odd, path), path).collect()
    assert_same_rows((row[:2] for row in rows), EDGE_CASE_ROWS)
    assert [row.ids for row in rows] == reference_token_ids(
        path, [row.text for row in rows]
    )
    assert [row.decoded for row in rows] == [row.text or "" for row in rows]
    assert bpe.round_trip(odd, path).collect() == rows


def test_skips_invalid_ids_and_replaces_invalid_utf8(spark):
    path = tokenizer_file(BYTE_VOCABULARY)
    ids_df = make_df(spark, [(None,), ([64, None, -1, 10**6, 65],)], "ids array<int>")
    assert sorted(row.decoded for row in bpe.decode(ids_df, path).collect()) == [
        "",
        "ab",
    ]
    # Synthetic text that is deliberately invalid UTF-8.
    corrupted_df = spark.range(1).select(F.lit(b"a\xff").cast("string").alias("text"))
    assert bpe.round_trip(corrupted_df, path).first().decoded == "a�"


def test_rejects_unsupported_tokenizer(odd, tmp_path):
    definition = json.loads(
        tokenising.read_tokenizer_json(tokenizer_file(BYTE_VOCABULARY))
    )
    (tmp_path / "other.json").write_text(
        json.dumps(definition | {"pre_tokenizer": None})
    )
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.encode(odd, str(tmp_path / "other.json"))
