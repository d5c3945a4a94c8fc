import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries, queries_sql, scratch, suffix_relay, suffix_tree
from tallyhouse.llm.ragged import factorize_keys
from tallyhouse.llm.suffix_branches import FIRST_WORD, Portion, partition_events
from tallyhouse.llm.suffix_tree import TreeConfig
from tests.llm.support import EDGE_CASE_ROWS, ask, make_df


class ReferenceSuffixTree:
    """Reference implementation of the model that stores every context in dictionaries."""

    def __init__(self, texts, config):
        self.growth = config
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, token in self.events(text):
                for depth in range(len(context) + 1):
                    self.followers[context[:depth]][token] += 1
        self.totals = Counter(
            {context: counts.total() for context, counts in self.followers.items()}
        )
        self.states = {()}
        for context, total in self.totals.items():
            if context and total >= 2:
                if self.gain(context) >= config.min_divergence * total:
                    self.states |= {
                        context[:depth] for depth in range(len(context) + 1)
                    }

    def events(self, text):
        tokens = [None, *re.findall(rb"\S+", (text or "").encode().lower()), b""]
        for i in range(1, len(tokens)):
            yield tuple(
                reversed(tokens[max(0, i - self.growth.max_depth) : i])
            ), tokens[i]

    def probability(self, context, token, leave_out=0):
        counts = self.followers[context]
        discount = self.growth.discount
        count = counts[token] - leave_out
        total = self.totals[context] - leave_out
        if not context:
            return (count + 1) / (total + len(counts) + 1)
        backoff_mass = discount * (len(counts) - (leave_out and not count))
        backoff_prob = self.probability(context[:-1], token, leave_out)
        return (max(count - discount, 0) + backoff_mass * backoff_prob) / total

    def gain(self, context):
        return sum(
            count
            * math.log(
                self.probability(context, x, 1) / self.probability(context[:-1], x, 1)
            )
            for x, count in self.followers[context].items()
        )

    def score(self, text):
        token_stats = []
        for context, token in self.events(text):
            while context not in self.states:
                context = context[:-1]
            log_probs = (
                math.log10(self.probability(state, token)) for state in ((), context)
            )
            token_stats.append((1, token in self.followers[()], *log_probs))
        return pytest.approx(
            tuple(map(sum, zip(*token_stats))), rel=1e-6, abs=1e-7 * len(token_stats)
        )


def collect_scores(docs, model):
    return {row.doc_id: row[1:] for row in suffix_tree.score(docs, model).collect()}


def collect_single_pass_scores(docs, first_held_out_id, config):
    scores_df = suffix_tree.train_and_score(
        docs, F.col("doc_id") < first_held_out_id, config
    )
    return {row.doc_id: row[1:-1] for row in scores_df.collect()}


def test_unigram_scores_match_sql_and_tree_outperforms_them_on_held_out_texts(
    spark, usual_dir
):
    rows = sorted(queries.language_model_scores(spark, usual_dir).collect())
    expected = sorted(ask(usual_dir, queries_sql.UNIGRAM_SCORES))
    assert [row[:5] for row in rows] == [row[:5] for row in expected]
    assert [row.base_score for row in rows] == pytest.approx(
        [row[5] for row in expected], rel=1e-9
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(x.score - x.base_score for x in held_out) > 0.1 * sum(
        x.n_tokens for x in held_out
    )


def test_scores_match_reference_with_skewed_word_counts(spread):
    rng = random.Random(3)
    phrases = [
        "the the",
        "the a b c",
        "the x b d",
        *(f"w{n}" for n in range(4)),
        "the the the",
    ]
    rows = [(n, " ".join(rng.choices(phrases, k=n % 30))) for n in range(200)]
    config = TreeConfig(max_depth=3, trunk_share=0.003)
    model = suffix_tree.train(make_df(spread, rows[:150]), config)
    reference = ReferenceSuffixTree([text for _, text in rows[:150]], config)
    assert (b"b", b"a") in reference.states and (
        b"b",
        b"a",
        b"the",
    ) not in reference.states
    assert model.count_states() == len(reference.states) and model.tree.salts.max() > 1
    for state in reference.states:
        vocabulary = [*reference.followers[()], b"unseen"]
        assert sum(
            reference.probability(state, token) for token in vocabulary
        ) == pytest.approx(1)
    rows.append((200, "the a b unseen"))
    expected = {n: reference.score(text) for n, text in rows}
    assert collect_scores(make_df(spread, rows), model) == expected
    assert collect_single_pass_scores(make_df(spread, rows), 150, config) == expected


def test_rare_context_becomes_state_in_large_corpus(spread):
    rows = list(enumerate(["p a b c yes", "q a b c no"] * 3 + ["filler " * 1000] * 100))
    reference = ReferenceSuffixTree([text for _, text in rows], TreeConfig())
    assert (b"c", b"b", b"a", b"p") in reference.states
    test_rows = [(0, "p a b c yes"), (1, "p a b c no"), (2, "unseen a b c unseen")]
    scores = collect_scores(
        make_df(spread, test_rows), suffix_tree.train(make_df(spread, rows))
    )
    assert scores == {n: reference.score(text) for n, text in test_rows}
    assert scores[0][-1] > scores[1][-1]


@pytest.mark.parametrize(("trunk_share", "hops"), [(1e-4, 1), (1, 1), (0.05, 2)])
def test_scores_are_independent_of_state_partitioning(
    spark, monkeypatch, trunk_share, hops
):
    if hops == 2:
        monkeypatch.setattr(suffix_relay, "_MOST_DIRECT", 8)
        monkeypatch.setattr(suffix_relay, "_TOKENS_PER_BUNDLE", 150)
    monkeypatch.setattr(suffix_tree, "_TOKENS_PER_WAVE", 1000)
    monkeypatch.setattr(suffix_tree, "_PORTION_BYTES", 5000)
    monkeypatch.setattr(suffix_tree, "_TOKENS_PER_BRANCH_SHARD", 100)
    rng = random.Random(5)
    words = [f"w{n}" for n in range(60)]
    weights = [(n + 1) ** -1.5 for n in range(60)]
    rows = [(n, " ".join(rng.choices(words, weights, k=n % 40))) for n in range(300)]
    config = TreeConfig(trunk_share=trunk_share)
    model = suffix_tree.train(make_df(spark, rows[:250]), config)
    reference = ReferenceSuffixTree([text for _, text in rows[:250]], config)
    assert model.count_states() == len(reference.states)
    # This text exceeds the batch size, and its contexts are frequent but unseen in training.
    rows.append((300, "new w0 " * 2000))
    expected = {n: reference.score(text) for n, text in rows}
    assert collect_scores(make_df(spark, rows), model) == expected
    assert collect_single_pass_scores(make_df(spark, rows), 250, config) == expected


def test_two_hop_shuffle_limits_batch_fan_out_with_many_shards():
    tokens = np.arange(50_000)
    shards = range(400_000)
    zeros = np.zeros(1, int)
    lengths = np.array([len(tokens)])
    states = np.zeros_like(tokens)
    batch = Portion(
        zeros, zeros, zeros, lengths, tokens, tokens + FIRST_WORD, states, []
    )
    probabilities = [np.full(len(tokens), 0.5)] * 2
    direct_fan_out, two_hop_fan_out = (
        len(dict(partition_events(batch, probabilities, zeros, 4, shards, range_size)))
        for range_size in (1, suffix_relay.shards_per_range(len(shards)))
    )
    assert direct_fan_out > 40_000 and two_hop_fan_out < 700


def test_shuffle_cleanup_is_enabled_only_in_cloned_session(spread):
    original_conf = spread.conf.getAll
    df = scratch.with_shuffle_cleanup(spread.range(3))
    conf_diff = df.sparkSession.conf.getAll.items() ^ original_conf.items()
    assert (
        conf_diff == {(scratch._SHUFFLE_CLEANUP, "true")}
        and spread.conf.getAll == original_conf
    )
    restored_df = scratch.moved_to(spread, df.distinct())
    assert (
        restored_df.sparkSession is spread
        and len(restored_df.collect()) == len(restored_df.collect()) == 3
    )


def test_edge_case_rows_are_scored_independently(odd):
    reference = ReferenceSuffixTree([text for _, text in EDGE_CASE_ROWS], TreeConfig())
    rows = [
        (row[0], row[1:])
        for row in suffix_tree.score(odd, suffix_tree.train(odd)).collect()
    ]
    for doc_id, text in EDGE_CASE_ROWS:
        rows.remove((doc_id, reference.score(text)))
    assert not rows


def test_empty_training_set_gives_unknown_token_probability_one(spark):
    model = suffix_tree.train(make_df(spark, []))
    assert collect_scores(make_df(spark, [(1, "a b")]), model) == {1: (3, 0, 0, 0)}
    scores_df = suffix_tree.train_and_score(
        make_df(spark, [(None, "a b")]), F.col("doc_id") > 0
    )
    assert scores_df.collect() == [(None, 3, 0, 0, 0, 0)]


@pytest.mark.parametrize("largest", [9, 2**60 - 1, 2**60, 2**63 - 1])
def test_factorizes_keys_with_or_without_spare_bits(largest):
    unique_keys, codes = factorize_keys(np.array([largest, 0, 5, largest, 5]))
    assert (unique_keys.tolist(), codes.tolist()) == ([0, 5, largest], [2, 0, 1, 2, 1])
