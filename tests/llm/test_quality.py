import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import quality, queries
from tallyhouse.llm.ragged import Ragged
from tallyhouse.llm.tasks import MAX_BATCH_BYTES
from tests.llm.support import EDGE_CASE_ROWS, ask, make_df, random_text, write_tables
from tests.support.datasets import assert_same_rows

EXAMPLE_SCHEMA = "text string, label int"


def test_predicts_held_out_labels(spark, usual_dir):
    labels = dict(ask(usual_dir, "SELECT doc_id, quality FROM labels"))
    rows = queries.quality_scores(spark, usual_dir).collect()
    assert len(rows) == 1000 and all(
        row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.85 * len(predictions) > 0


def test_join_labels_returns_every_labelled_text(spread, odd):
    labels = make_df(
        spread, [(3, 1), (3, 0), (21, 1), (None, 1), (99, 1)], "doc_id int, label int"
    )
    expected = [("One", 0), ("first of two texts", 1), ("the other", 1)]
    assert_same_rows(quality.join_labels(odd, labels).collect(), expected)


def test_svm_solver_closes_duality_gap():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(60, 5))
    labels = np.sign(points[:, 0] + rng.normal(size=60))
    features = Ragged(np.tile(np.arange(5), 60), np.arange(61) * 5)
    config = quality.TrainingConfig(cost=0.5, tolerance=1e-6, max_epochs=5000)
    weights, bias, multipliers = quality.fit_svm_dual(
        features, points.ravel(), labels, config
    )
    penalty = (weights[:5] @ weights[:5] + bias**2) / 2
    hinge_loss = np.maximum(1 - labels * (points @ weights[:5] + bias), 0).sum()
    assert penalty + 0.5 * hinge_loss == pytest.approx(
        multipliers.sum() - penalty, abs=1e-4
    )


def test_features_cover_full_text_and_do_not_leak_across_rows():
    texts = ["a b", "", random_text(1, 5000), random_text(1, 5000) + " !!"]
    batched = quality.extract_features(pa.array(texts)).to_lists().to_pylist()
    assert batched == [
        quality.extract_features(pa.array([text])).values.tolist() for text in texts
    ]
    assert set(batched[2]) < set(batched[3])


def test_model_trained_on_bounded_sample_scores_edge_case_rows(spread, odd):
    positives = [(random_text(seed, 40), 1) for seed in range(30)]
    negatives = [
        (random_text(seed, 40).upper().replace(" ", "!! "), 0) for seed in range(30)
    ]
    examples = make_df(
        spread,
        [*positives, *negatives, *negatives, (None, 1), ("x", None), ("y", 7)],
        EXAMPLE_SCHEMA,
    )
    model = quality.train(examples, quality.TrainingConfig(max_rows=40))
    rows = quality.score(odd, model).collect()
    assert_same_rows((row[:2] for row in rows), EDGE_CASE_ROWS)
    scores = {row.text: row.score for row in rows}
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )
    clean_score, noisy_score = model.probabilities(
        pa.array([random_text(99, 40), "BAD!! FACE!! " * 9])
    ).to_pylist()
    assert noisy_score < 0.3 < clean_score


@pytest.mark.parametrize(
    ("examples", "expected"), [([], 0.5), ([("a", 1), ("b", 1)], 0.75)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, examples, expected):
    model = quality.train(make_df(spark, examples, EXAMPLE_SCHEMA))
    assert model.probabilities(pa.array(["", "a"])).to_pylist() == pytest.approx(
        [expected] * 2
    )


def shouted(seed):
    return random_text(seed, 40).upper().replace(" ", "!! ")


def test_stays_accurate_with_oversized_texts_and_class_imbalance(spark):
    oversized = [(random_text(seed, 9000), 1) for seed in range(40)] + [
        ("a " * MAX_BATCH_BYTES, 1)
    ]
    examples = [(random_text(seed, 40), 1) for seed in range(2000)] + [
        (shouted(n), 0) for n in range(6)
    ]
    config = quality.TrainingConfig(max_rows=60, max_bytes=20_000)
    model = quality.train(make_df(spark, oversized + examples, EXAMPLE_SCHEMA), config)
    test_seeds = range(5000, 5020)
    positives = [random_text(seed, 40) for seed in test_seeds]
    negatives = [*map(shouted, test_seeds)]
    assert np.max(model.probabilities(pa.array(negatives))) < 0.3
    assert np.min(model.probabilities(pa.array(positives))) > 0.7


def test_log_ratios_and_scores_match_reference_formulas(spark):
    def extract_ngrams(text):
        return quality.extract_features(pa.array([text])).values.tolist()

    examples = [(random_text(seed, 9), 1) for seed in range(12)] + [
        (shouted(n % 5), 0) for n in range(7)
    ]
    model = quality.train(make_df(spark, examples, EXAMPLE_SCHEMA))
    counts_by_class = [
        Counter(
            x for text, label in examples if label == n for x in extract_ngrams(text)
        )
        for n in (0, 1)
    ]
    totals = [counts.total() + 1 for counts in counts_by_class]
    text = f"{random_text(3, 9)} {shouted(50)} unseen"
    frequencies = [
        [counts[x] / n + 1 / min(totals) for x in extract_ngrams(text)]
        for counts, n in zip(counts_by_class, totals)
    ]
    log_ratios = [math.log(pos / neg) for neg, pos in zip(*frequencies)]
    assert model.ratios[extract_ngrams(text)] == pytest.approx(log_ratios, abs=1e-5)
    margin = (
        np.dot(model.weights[extract_ngrams(text)], log_ratios)
        / math.hypot(*log_ratios)
        + model.bias
    )
    expected = 1 / (1 + math.exp(-model.slope * margin - model.shift))
    actual = quality.score(make_df(spark, [(1, text)]), model).first().score
    assert actual == pytest.approx(expected, abs=1e-5)


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    docs = [(n, random_text(n, 40) if n % 2 else shouted(n)) for n in range(40)]
    results = []
    for flip in (0, 1):
        labels = [
            (n, n % 2 ^ flip * (zlib.crc32(b"%d" % n) % 5 == 0)) for n in range(40)
        ]
        data_dir = write_tables(tmp_path, documents=docs, labels=labels)
        results.append(sorted(queries.quality_scores(spark, data_dir).collect()))
    assert results[0] == results[1] and any(row.held_out for row in results[0])
