"""Language identification that labels the spans of mixed-language text.

A word is a run of letters in one script, and its candidates are the languages that use that script.
Each candidate scores the word by its character n-grams. The Viterbi algorithm then finds the best
label sequence for a text's words, with a penalty for each language switch. Even random letters have
a top-scoring language, so a span only counts towards the score if it also resembles typical text in
that language. Addresses, paths and keys are not natural language, so they are skipped in any text
that has other words.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.blobs import COUNT_PAGES_SCHEMA, paginate_counts, sum_count_pages
from tallyhouse.llm.corpus import valid_utf8_text, with_struct_fields
from tallyhouse.llm.ragged import (
    Ragged,
    group_offsets,
    lengths_to_offsets,
    offsets_to_row_indices,
    lag_values,
    concat_ranges,
    row_sums,
)
from tallyhouse.llm.tasks import (
    Batches,
    PerWorker,
    apply_kernel,
    struct_array,
    split_text_batches,
)
from tallyhouse.llm.words import Spans, distinct, extend_hash, find_runs

UNDETERMINED = "und"

# The main Unicode blocks of each script. All other letters share one catch-all script.
SCRIPT_RANGES = {
    "Latin": [
        (0x41, 0x2FF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F), (0xA640, 0xA69F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

_NUM_SCRIPTS = len(SCRIPT_RANGES) + 2
_MAX_FEATURE_BITS = 17
_NGRAM_ORDER = 4
# A language uses a script if that script accounts for at least this share of its letters.
_MIN_SCRIPT_SHARE = 0.01
# Smoothing weight of the background n-gram distribution, pooled over all languages.
_BACKGROUND_WEIGHT = 0.01
_EXCLUDED_SCORE = -1e4
# A run of visible ASCII containing any of these is treated as an address, path or key, not prose.
_CODE_CHARS = b"0123456789@/\\_="
# Limits the size of the language-by-word score matrix that a task holds in memory.
_SCORING_BATCH_BUDGET = 8 << 20
_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint, lang: string>>"
_PREDICTION_SCHEMA = (
    f"struct<lang_pred: string, score: double, native: double, spans: {_SPANS_SCHEMA}>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language script usage and log probabilities of hashed n-grams."""

    languages: list[str]
    uses_script: np.ndarray
    log_probabilities: np.ndarray

    @property
    def feature_bits(self) -> int:
        return self.log_probabilities.shape[1].bit_length() - 1

    @cached_property
    def least_fits(self) -> np.ndarray:
        """Per-language mean n-gram log probability below which text is out of distribution.

        The threshold is halfway between the mean for training text and that for uniform n-grams.
        """
        mean_log_probs = (np.exp(self.log_probabilities) * self.log_probabilities).sum(
            axis=1
        )
        return (mean_log_probs - np.log(2) * self.feature_bits) / 2


def train(docs: DataFrame, max_weights: int = 1 << 25) -> LanguageModel:
    """Train a model from the n-gram and script counts of each full ``text``, grouped by ``lang``.

    Rows without a language or without letters have no effect, duplicate rows count each time, and
    other columns are ignored. Empty input gives a model with no languages. The model is broadcast,
    so it is capped at ``max_weights`` four-byte weights. No language is dropped: if there are more
    than fit (256 by default), each language's n-grams are hashed into fewer buckets.
    """
    labelled = docs.filter(F.col("lang") != UNDETERMINED)
    examples = labelled.select("lang", valid_utf8_text().alias("text"))
    weights_per_language = max_weights // max(
        examples.select("lang").distinct().count(), 1
    )
    if weights_per_language < 2:
        raise ValueError(
            f"max_weights={max_weights} leaves no two weights for each language"
        )
    feature_bits = min(weights_per_language.bit_length() - 1, _MAX_FEATURE_BITS)
    alphabet = PerWorker(docs.sparkSession, _Alphabet, feature_bits)
    num_features = 1 << feature_bits

    def count_features(batches: Batches) -> Batches:
        vectors = defaultdict(lambda: np.zeros(_NUM_SCRIPTS + num_features, np.int64))
        for batch in split_text_batches(batches):
            labels = batch["lang"].dictionary_encode()
            for label_id, language in enumerate(labels.dictionary.to_pylist()):
                texts = batch["text"].filter(labels.indices.to_numpy() == label_id)
                vectors[language] += alphabet.get().read(texts).counts(num_features)
        yield from paginate_counts(vectors)

    totals = sum_count_pages(examples.mapInArrow(count_features, COUNT_PAGES_SCHEMA))
    languages = sorted(language for language, vector in totals.items() if vector.any())
    count_matrix = np.array([totals[language] for language in languages], np.float32)
    script_shares, ngram_probs = (
        counts / counts.sum(axis=1, keepdims=True)
        for counts in np.hsplit(
            count_matrix.reshape(-1, _NUM_SCRIPTS + num_features), [_NUM_SCRIPTS]
        )
    )
    background = (ngram_probs.sum(axis=0) + 1 / num_features) / (len(languages) + 1)
    smoothed = (1 - _BACKGROUND_WEIGHT) * ngram_probs + _BACKGROUND_WEIGHT * background
    return LanguageModel(
        languages, script_shares >= _MIN_SCRIPT_SHARE, np.log(smoothed)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` columns, computed from each full ``text``.

    ``spans`` lists the single-language spans as code point offsets with exclusive ends.
    ``lang_pred`` is the language with the most letters, with ties broken by name. ``score`` is its
    share of the letters, each weighted by the probability that its word is in that language.
    Letters have zero weight if no language uses their script, or if their span is out of
    distribution even for its best language. Null texts, texts without letters, and all texts under
    a model with no languages get ``und`` with a score of 0.

    Rows are processed independently, regardless of id. Each text is loaded in full, using 100 bytes
    of memory per input byte plus 5 per language. Other columns pass through unless an output column
    has the same name. Empty input returns no rows.

    Args:
        switch_penalty: The log-likelihood cost of a language switch. Also the margin by which a
            span must fall below ``LanguageModel.least_fits`` to be out of distribution.
    """
    return with_struct_fields(
        docs, _predict_languages(docs, model, switch_penalty).dropFields("native")
    )


def filter_known_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_share: float = 0.2,
    switch_penalty: float = 12.0,
) -> DataFrame:
    """Keep the rows with more than ``min_share`` of their letters in known languages.

    Every in-distribution span from ``identify_languages`` counts, so it does not matter how many
    languages a text mixes or how hard similar ones are to distinguish. Texts without letters are
    dropped, including null and empty ones. A model with no languages drops nothing else. Rows are
    evaluated independently and returned unchanged, with all columns. Empty input returns no rows.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(
        _predict_languages(docs, model, switch_penalty)["native"] > min_share
    )


def viterbi(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Label the words of a batch of texts, given a language-by-word matrix of ``scores``.

    Decoding is vectorised across texts: step ``t`` holds word ``t`` of each text that has one,
    longest text first, so the active texts are always a prefix of those in the previous step.
    """
    lengths = np.diff(offsets)
    text_indices = offsets_to_row_indices(offsets)
    step_indices = np.arange(len(text_indices)) - offsets[text_indices]
    step_offsets = lengths_to_offsets(np.bincount(step_indices))
    positions = (
        step_offsets[step_indices] + np.argsort(np.argsort(-lengths))[text_indices]
    )
    path_scores = np.empty_like(scores)
    path_scores[:, positions] = scores

    def iter_transitions(steps: range) -> Iterator[tuple[slice, slice]]:
        for step in steps:
            prev_start, start, stop = step_offsets[step - 1 : step + 2].tolist()
            yield slice(prev_start, prev_start + stop - start), slice(start, stop)

    transition_steps = range(1, len(step_offsets) - 1)
    for prev, curr in iter_transitions(transition_steps):
        relative_scores = path_scores[:, prev] - np.maximum.reduce(path_scores[:, prev])
        path_scores[:, curr] += np.maximum(relative_scores, -penalty)

    labels = path_scores.argmax(axis=0)
    keeps_label = path_scores - path_scores.max(axis=0) >= -penalty
    columns = np.arange(len(labels))
    for prev, curr in iter_transitions(transition_steps[::-1]):
        np.copyto(
            labels[prev], labels[curr], where=keeps_label[labels[curr], columns[prev]]
        )
    return labels[positions]


class _Words(NamedTuple):
    """A batch of tokenised texts. ``codes`` maps each word to its index among the distinct words."""

    text_offsets: np.ndarray
    spans: Spans
    codes: np.ndarray
    scripts: np.ndarray
    grams: Ragged

    def counts(self, num_features: int) -> np.ndarray:
        """Return the letter counts per script, followed by the n-gram counts."""
        lengths = self.spans.ends - self.spans.starts
        letter_counts = np.bincount(self.scripts[self.codes], lengths, _NUM_SCRIPTS)
        ngram_weights = np.repeat(np.bincount(self.codes), self.grams.lengths)
        ngram_counts = np.bincount(self.grams.values, ngram_weights, num_features)
        return np.append(letter_counts, ngram_counts).astype(np.int64)


class _Alphabet:
    """Lookup tables for the script (0 for non-letters) and lowercase form of every code point."""

    def __init__(self, feature_bits: int) -> None:
        self._feature_bits = feature_bits
        self._lower = np.arange(0x110000, dtype="<u4")
        characters = self._lower.view("<U1")
        self._scripts = np.full(len(characters), _NUM_SCRIPTS - 1, np.uint8)
        for script, blocks in enumerate(SCRIPT_RANGES.values(), 1):
            for first, last in blocks:
                self._scripts[first : last + 1] = script
        self._scripts *= np.strings.isalpha(characters)
        uppercase = np.flatnonzero(np.strings.isupper(characters))
        self._lower[uppercase] = [
            ord(chr(code_point).lower()[0]) for code_point in uppercase
        ]
        self._is_code_sign = np.isin(self._lower, list(_CODE_CHARS))

    def read(self, texts: pa.Array) -> _Words:
        strings = texts.to_pylist()
        offsets = lengths_to_offsets([*map(len, strings)])
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        spans = self._prose_words(code_points, offsets)
        vocabulary, codes = distinct(code_points, spans)
        data, byte_offsets = Ragged.from_arrow(vocabulary)
        letters = Ragged(self._lower[data.view("<u4")], byte_offsets // 4)
        scripts = self._scripts[letters.values[letters.offsets[:-1]]]
        return _Words(
            offsets, spans, codes, scripts, _hash_ngrams(letters, self._feature_bits)
        )

    def _prose_words(self, code_points: np.ndarray, offsets: np.ndarray) -> Spans:
        """Find words that start outside code-like tokens, or all of a text's words if none does."""
        words = find_runs(self._scripts[code_points], offsets)
        ascii_runs = find_runs((code_points > 0x20) & (code_points < 0x7F), offsets)
        code_char_positions = np.flatnonzero(self._is_code_sign[code_points])
        code_runs = np.unique(
            np.searchsorted(ascii_runs.starts, code_char_positions, "right") - 1
        )
        first, stop = np.searchsorted(
            words.starts, [ascii_runs.starts[code_runs], ascii_runs.ends[code_runs]]
        )
        is_prose = np.ones(len(words.starts), bool)
        is_prose[concat_ranges(first, stop - first)] = False
        is_prose |= np.repeat(
            row_sums(is_prose, words.offsets) == 0, np.diff(words.offsets)
        )
        starts = words.starts[is_prose]
        return Spans(starts, words.ends[is_prose], np.searchsorted(starts, offsets))


def _hash_ngrams(letters: Ragged, feature_bits: int) -> Ragged:
    """Hash the left-padded n-grams that end at each letter and at the end-of-word marker."""
    symbols, offsets = letters.ending_with(ord(" "))
    features = np.empty((len(symbols), _NGRAM_ORDER), np.int32)
    hashes = np.zeros(len(symbols), np.uint64)
    for length in range(_NGRAM_ORDER):
        hashes = extend_hash(lag_values(hashes, offsets, length), symbols)
        features[:, length] = hashes >> (64 - feature_bits)
    return Ragged(features.ravel(), offsets * _NGRAM_ORDER)


def _predict_languages(docs: DataFrame, model: LanguageModel, penalty: float) -> Column:
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED), F.lit(0), F.lit(0), F.array()).cast(
            _PREDICTION_SCHEMA
        )
    worker_state = PerWorker(
        docs.sparkSession, lambda: (_Alphabet(model.feature_bits), model)
    )

    def predict_batch(texts: pa.Array) -> pa.Array:
        alphabet, worker_model = worker_state.get()
        return _label_words(alphabet.read(texts), worker_model, penalty)

    budget = _SCORING_BATCH_BUDGET // max(len(model.languages), 4)
    return apply_kernel(predict_batch, valid_utf8_text(), _PREDICTION_SCHEMA, budget)


def _label_words(words: _Words, model: LanguageModel, penalty: float) -> pa.Array:
    candidates = model.uses_script[:, words.scripts]
    is_known_script = candidates.any(axis=0)
    ngrams = words.grams
    # Divide by the n-gram order, since each letter is counted once per n-gram length.
    log_likelihoods = np.array(
        [
            row_sums(row[ngrams.values], ngrams.offsets) / _NGRAM_ORDER
            for row in model.log_probabilities
        ]
    )
    margins = log_likelihoods - np.outer(
        model.least_fits, ngrams.lengths / _NGRAM_ORDER
    )
    scores = np.where(candidates | ~is_known_script, log_likelihoods, -np.inf)
    scores = (
        np.maximum(scores - scores.max(axis=0), _EXCLUDED_SCORE).astype(np.float32)
        * is_known_script
    )
    posteriors = np.exp(scores) / np.exp(scores).sum(axis=0) * is_known_script

    starts, ends, offsets = words.spans
    labels = viterbi(scores.take(words.codes, axis=1), offsets, penalty)
    text_indices = offsets_to_row_indices(offsets)
    shape = (len(offsets) - 1, len(model.languages))
    span_offsets = group_offsets(text_indices, labels)
    in_distribution = (
        row_sums((margins * is_known_script)[labels, words.codes], span_offsets)
        >= -penalty
    )
    in_distribution = (
        np.repeat(in_distribution, np.diff(span_offsets)) & is_known_script[words.codes]
    )
    confidence = posteriors[labels, words.codes] * in_distribution
    letter_counts, weighted_counts = (
        np.bincount(
            text_indices * shape[1] + labels, weights, shape[0] * shape[1]
        ).reshape(shape)
        for weights in (ends - starts, (ends - starts) * confidence)
    )
    top_labels = letter_counts.argmax(axis=1)
    total_letters = letter_counts.sum(axis=1)

    language_names = pa.array([*model.languages, UNDETERMINED])
    text_starts = words.text_offsets[text_indices[span_offsets[:-1]]]
    spans = struct_array(
        start=starts[span_offsets[:-1]] - text_starts,
        end=ends[span_offsets[1:] - 1] - text_starts,
        lang=language_names.take(labels[span_offsets[:-1]]),
    )
    return struct_array(
        lang_pred=language_names.take(
            np.where(total_letters > 0, top_labels, shape[1])
        ),
        score=weighted_counts[np.arange(shape[0]), top_labels]
        / np.maximum(total_letters, 1),
        native=row_sums((ends - starts) * in_distribution, offsets)
        / np.maximum(total_letters, 1),
        spans=Ragged(spans, np.searchsorted(span_offsets, offsets)).to_lists(),
    )
