"""Document quality classifier: a support vector machine with Naive Bayes features (NBSVM).

Each n-gram indicator is scaled by the log-count ratio of the two classes (Wang and Manning, 2012),
and a linear hinge-loss model is fitted by dual coordinate descent (Hsieh et al., 2008). The ratios
use all labelled documents; the SVM is fitted on a bounded sample of them. Platt scaling on
cross-validated margins (Platt, 1999) converts the score to a probability.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.blobs import COUNT_PAGES_SCHEMA, paginate_counts, sum_count_pages
from tallyhouse.llm.corpus import valid_utf8_text, split_by_bloom_filter
from tallyhouse.llm.ragged import (
    Ragged,
    group_offsets,
    offsets_to_row_indices,
    lag_values,
    row_sums,
)
from tallyhouse.llm.tasks import PerWorker, apply_kernel, split_text_batches
from tallyhouse.llm.words import WHITESPACE, extend_hash, hashes, find_runs, translate
from tallyhouse.session import materialise

_FEATURE_BITS = 20
_NUM_FEATURES = 1 << _FEATURE_BITS
_TOKEN_ORDER, _SHAPE_ORDER = 2, 4
_NUM_FOLDS = 3
# Fraction of max_rows reserved per class, and fraction of max_bytes above which a text is long.
_CLASS_SHARE, _LONG_SHARE = 0.1, 0.02

# Tokens are runs of word bytes (1) and runs of punctuation (2).
_TOKEN_CLASSES = bytes(
    0 if byte in WHITESPACE else 2 if chr(byte) in string.punctuation else 1
    for byte in range(256)
)
# A token's shape is the class of its first and last byte, and whether it repeats the previous token.
_ALPHANUMERIC = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BYTE_SHAPES = bytes.maketrans(
    _ALPHANUMERIC.encode() + bytes(range(128, 256)),
    b"0" * 10 + b"A" * 26 + b"a" * (26 + 128),
)


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling and solver settings for SVM training.

    Attributes:
        max_rows: Maximum number of distinct labelled texts in the sample, selected by hash.
            A tenth of the rows is reserved for a rare class, and calibration corrects for this.
        max_bytes: Maximum total size of the sampled texts. Very long texts are selected last, and
            any text that exceeds the remaining budget is skipped.
        cost: The SVM's C parameter, which weights the hinge loss against the margin width.
        tolerance: The solver stops when no projected gradient exceeds this value.
        max_epochs: Maximum number of solver passes.
    """

    max_rows: int = 8_000
    max_bytes: int = 16 << 20
    cost: float = 10.0
    tolerance: float = 0.05
    max_epochs: int = 30


@dataclass(frozen=True)
class QualityModel:
    """Log-count ratios and weights per hashed n-gram, plus the Platt scaling parameters."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, features: Ragged) -> np.ndarray:
        terms = self.weights[features.values] * _scale_features(features, self.ratios)
        return row_sums(terms, features.offsets) + self.bias

    def probabilities(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            _sigmoid(self.slope * self.margins(extract_features(texts)) + self.shift)
        )


def join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join each ``text`` to its ``label`` on ``doc_id``, using the lowest if there are several.

    Most documents are unlabelled, so a fixed-size Bloom filter of the labelled ids drops them
    before the join's shuffle. Rows with a null id never match.
    """
    deduped_labels = labels.groupBy("doc_id").agg(F.min("label").alias("label"))
    candidates, _ = split_by_bloom_filter(docs.select("doc_id", "text"), labels)
    return candidates.join(deduped_labels.hint("shuffle_hash"), "doc_id").select(
        "text", "label"
    )


def train(
    examples: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train the classifier on ``text`` and ``label``, where 1 is good quality and 0 is bad.

    Rows with any other label, including null, and all other columns are ignored. Null text is
    treated as empty. Duplicate examples all count towards the ratios, but are sampled only once.
    With fewer than two classes, the model predicts the smoothed fraction of good examples.
    """
    labelled = examples.filter(F.col("label").isin(0, 1))
    texts = materialise(labelled.select(valid_utf8_text().alias("text"), "label"))
    totals = sum_count_pages(texts.mapInArrow(_count_features, COUNT_PAGES_SCHEMA))
    counts = np.array(
        [totals.get(label, np.zeros(_NUM_FEATURES, np.int64)) for label in "01"]
    )
    hashed = texts.withColumn("lot", F.xxhash64("text", "label"))
    size = F.octet_length("text").alias("size")
    candidates = materialise(hashed.select("label", "lot", size).distinct())
    features, labels, frequencies = _collect_sample(
        hashed, _select_sample_hashes(candidates, config)
    )

    margins = np.zeros(len(labels))
    for fold in range(_NUM_FOLDS):
        held_out = np.arange(len(labels)) % _NUM_FOLDS == fold
        train_counts = counts - _class_counts(
            features.take(held_out), labels[held_out], frequencies[held_out]
        )
        fold_model = _fit(
            features.take(~held_out), labels[~held_out], train_counts, config
        )
        margins[held_out] = fold_model.margins(features.take(held_out))
    slope, shift = _calibrate(
        margins, labels, dict(candidates.groupBy("label").count().collect())
    )
    return replace(_fit(features, labels, counts, config), slope=slope, shift=shift)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that the whole ``text`` is of good quality.

    Each row is scored independently, regardless of its id. Null text is treated as empty, and empty
    text is scored from the bias alone. Texts are processed whole, regardless of length, using up to
    100 bytes of memory per input byte. Other columns pass through, but an existing ``score`` is
    overwritten. Empty input returns no rows.
    """
    worker_model = PerWorker.holding(docs.sparkSession, model)
    scores = apply_kernel(
        lambda x: worker_model.get().probabilities(x), valid_utf8_text(), "double"
    )
    return docs.withColumn("score", scores)


def extract_features(texts: pa.Array) -> Ragged:
    """Return the distinct hashed token n-grams and token-shape n-grams of each text."""
    data, offsets = Ragged.from_arrow(texts)
    tokens = find_runs(translate(data, _TOKEN_CLASSES), offsets)
    first, last = (
        translate(data[pos], _BYTE_SHAPES) for pos in (tokens.starts, tokens.ends - 1)
    )
    token_hashes = hashes(data, tokens)
    is_repeat = token_hashes == lag_values(token_hashes, tokens.offsets)
    shapes = (first.astype(np.uint64) << 8 | last) << 1 | is_repeat
    text_keys = offsets_to_row_indices(tokens.offsets) << _FEATURE_BITS
    keys = []
    for symbols, order in ((token_hashes, _TOKEN_ORDER), (shapes, _SHAPE_ORDER)):
        ngrams = np.zeros_like(symbols)
        for length in range(order):
            ngrams = extend_hash(lag_values(ngrams, tokens.offsets, length), symbols)
            keys.append(text_keys | (ngrams >> (64 - _FEATURE_BITS)).view(np.int64))
    keys = np.sort(np.concatenate(keys))
    keys = keys[group_offsets(keys)[:-1]]
    feature_offsets = np.searchsorted(keys, np.arange(len(offsets)) << _FEATURE_BITS)
    return Ragged((keys & (_NUM_FEATURES - 1)).astype(np.int32), feature_offsets)


def fit_svm_dual(
    features: Ragged, values: np.ndarray, signs: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, float, np.ndarray]:
    """Fit a hinge-loss linear SVM by dual coordinate descent.

    Returns the weights, the bias (the weight of a constant feature) and the Lagrange multipliers.
    Each epoch visits only the examples that violate the optimality conditions at its start.
    """
    weights = np.zeros(_NUM_FEATURES)
    bias = 0.0
    alphas = np.zeros(len(signs))
    hessian_diag = row_sums(values**2, features.offsets) + 1
    rng = np.random.default_rng(0)
    for _ in range(config.max_epochs):
        gradients = (
            signs
            * (row_sums(weights[features.values] * values, features.offsets) + bias)
            - 1
        )
        can_update = np.where(gradients < 0, alphas < config.cost, alphas > 0)
        violators = np.flatnonzero(can_update & (np.abs(gradients) > config.tolerance))
        if not len(violators):
            break
        for row in rng.permutation(violators):
            row_slice = slice(features.offsets[row], features.offsets[row + 1])
            indices = features.values[row_slice]
            example = values[row_slice]
            gradient = signs[row] * ((weights[indices] * example).sum() + bias) - 1
            new_alpha = min(
                max(alphas[row] - gradient / hessian_diag[row], 0), config.cost
            )
            step, alphas[row] = (new_alpha - alphas[row]) * signs[row], new_alpha
            weights[indices] += step * example
            bias += step
    return weights, float(bias), alphas


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, _NUM_FEATURES), np.int64)
    for batch in split_text_batches(batches):
        labels = batch["label"].to_numpy()
        counts += _class_counts(
            extract_features(batch["text"]), labels, np.ones(len(labels))
        )
    yield from paginate_counts(dict(zip("01", counts)))


def _class_counts(
    features: Ragged, labels: np.ndarray, frequencies: np.ndarray
) -> np.ndarray:
    flat_indices = (
        np.repeat(labels.astype(np.int64), features.lengths) * _NUM_FEATURES
        + features.values
    )
    counts = np.bincount(
        flat_indices, np.repeat(frequencies, features.lengths), 2 * _NUM_FEATURES
    )
    return counts.astype(np.int64).reshape(2, _NUM_FEATURES)


def _select_sample_hashes(candidates: DataFrame, config: TrainingConfig) -> list[int]:
    """Sample the lowest hashes, alternating classes up to their quota, then from either class."""
    flagged = candidates.withColumn(
        "is_long", F.col("size") > _LONG_SHARE * config.max_bytes
    )
    class_dfs = (
        flagged.filter(F.col("label") == label).orderBy("is_long", "lot")
        for label in (0, 1)
    )
    ranked = sorted(
        (
            row.is_long and rank > 0,
            min(rank, _CLASS_SHARE * config.max_rows),
            row.lot,
            row.size,
        )
        for class_df in class_dfs
        for rank, row in enumerate(class_df.take(config.max_rows))
    )
    selected, remaining_bytes = [], config.max_bytes
    for *_, sample_hash, size in ranked:
        if size <= remaining_bytes and len(selected) < config.max_rows:
            selected.append(sample_hash)
            remaining_bytes -= size
    return selected


def _collect_sample(
    hashed: DataFrame, sample_hashes: list[int]
) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Collect the features, labels and occurrence counts of the sampled texts, sorted by label."""
    selected = hashed.sparkSession.createDataFrame(
        pa.table({"lot": pa.array(sample_hashes, pa.int64())})
    )
    sample = (
        hashed.join(F.broadcast(selected), "lot", "left_semi")
        .groupBy("text", "label", "lot")
        .count()
        .withColumn(
            "features",
            apply_kernel(_extract_feature_lists, F.col("text"), "array<int>"),
        )
        .drop("text")
        .toArrow()
        .sort_by([("label", "ascending"), ("lot", "ascending")])
    )
    features = Ragged.from_arrow(sample["features"].combine_chunks())
    return features, sample["label"].to_numpy(), sample["count"].to_numpy()


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return extract_features(texts).to_lists()


def _fit(
    features: Ragged, labels: np.ndarray, counts: np.ndarray, config: TrainingConfig
) -> QualityModel:
    # Pseudo-counts are proportional to class totals, so an unseen n-gram has a log ratio of zero.
    class_totals = counts.sum(axis=1, keepdims=True) + 1.0
    log_neg, log_pos = np.log(counts / class_totals + 1 / class_totals.min())
    ratios = (log_pos - log_neg).astype(np.float32)
    weights, bias, _ = fit_svm_dual(
        features, _scale_features(features, ratios), 2.0 * labels - 1, config
    )
    return QualityModel(ratios, weights.astype(np.float32), bias)


def _scale_features(features: Ragged, ratios: np.ndarray) -> np.ndarray:
    """Scale the indicators by their log-count ratios and L2-normalise each text's vector."""
    values = ratios[features.values]
    norms = np.sqrt(row_sums(values**2, features.offsets)).astype(np.float32)
    return values / np.repeat(np.where(norms > 0, norms, 1), features.lengths)


def _calibrate(
    margins: np.ndarray, labels: np.ndarray, class_sizes: dict[int, int]
) -> tuple[float, float]:
    """Fit the Platt slope and shift to smoothed labels, using a Hessian bound to avoid overshoot.

    Each sampled text is weighted by the inverse of its class's sampling rate.
    """
    n_pos = (labels == 1).sum()
    n_neg = (labels == 0).sum()
    if not n_pos or not n_neg:
        return 0.0, float(np.log((n_pos + 1) / (n_neg + 1)))
    targets = np.where(labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    weighted = inputs.T * np.where(
        labels == 1, class_sizes[1] / n_pos, class_sizes[0] / n_neg
    )
    inv_hessian_bound = np.linalg.pinv(weighted @ inputs / 4)
    coefs = np.zeros(2)
    for _ in range(2_000):
        coefs += inv_hessian_bound @ (weighted @ (targets - _sigmoid(inputs @ coefs)))
    # With very few examples, the held-out margins can correlate negatively with the labels.
    return (float(coefs[0]), float(coefs[1])) if coefs[0] > 0 else (1.0, 0.0)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
