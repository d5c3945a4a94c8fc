"""Detect and mask credentials in text.

Three regexes produce the base findings: values after a sensitive keyword (``assign``), access key
IDs (``access``) and long hex strings (``hex``). In addition, ``iter_assignments`` resolves names to
the literals assigned to them, directly or through other variables. A literal is reported
(``literal``) if the name's sensitivity times the value's plausibility meets the score threshold.

Both ``find_secrets`` and ``mask_secrets`` treat null text as empty (no findings), process each row
independently of its ID, and preserve other columns unless an output column has the same name. Empty
input returns no rows. Texts are scanned without chunking, regardless of length. No shuffle is needed.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import cache, partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.assignments import URL_PASSWORD_PATTERN, Value, iter_assignments
from tallyhouse.llm.corpus import valid_utf8_text, unused_column_name
from tallyhouse.llm.tasks import apply_kernel

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "literal")

# Each pattern has a single capture group, which matches the secret.
_BASE_PATTERNS = (
    r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    r"(AKIA[A-Z0-9]{16,})",
    r"([0-9a-f]{24,})",
)
_SHORTEST_SECRET = 6

# Confidence that a name holds a secret if it contains the term, as one word or two adjacent words.
_SENSITIVITY = {
    **dict.fromkeys(
        ["password", "passwd", "passphrase", "secret", "apikey", "privatekey"], 1.0
    ),
    **dict.fromkeys(
        ["accesskey", "signingkey", "encryptionkey", "masterkey", "accountkey"], 1.0
    ),
    **dict.fromkeys(["token", "credential", "pwd", "authorization", "bearer"], 0.9),
    **dict.fromkeys(["pass", "auth", "dsn", "connectionstring"], 0.7),
    **dict.fromkeys(["key", "salt", "cookie"], 0.5),
}
# Names ending in one of these words hold metadata about a secret, not the secret itself.
_DESCRIPTIVE_ENDINGS = frozenset(
    "count dir env expiry field file format header hint id label length limit name path pattern "
    "policy prefix prompt size timeout ttl type uri url".split()
)
_NAME_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLACEHOLDER = re.compile(
    r"(.)\1*|<.*>|\[.*\]|\$?\{.*\}|\$[A-Z_]+|%.*%|none|null|true|false|required|undefined"
    r"|(?:your|example|sample|dummy|placeholder|redacted|change_?me)(?:[\W_].*)?",
    re.IGNORECASE,
)
# Unlike a word or an identifier, a passphrase is a long run with no capitals or underscores.
_PASSPHRASE = re.compile(r"[a-z]{18,}")
_IDENTIFIER = re.compile(r"[^\W\d]+(?:[.-][^\W\d]+)*[.!?:]?")
# Likely false positives among base findings: function calls or subscripts, digits after a decimal
# point, and hex strings shortly after a revision or checksum keyword.
_CALLED = re.compile(r"(?<![\"'])[A-Za-z_][A-Za-z_.]*[(\[]")
_DECIMALS = re.compile(r"(?<=[0-9]\.)[0-9]+")
_NAMES_DIGEST = re.compile(
    r"\b(commit|revert|revision|merge|fix(e[ds])?|checksum|digest|md5|sha-?[0-9]*)\b[^\n]{0,12}\Z",
    re.IGNORECASE,
)
_DIGEST_REACH, _HARMLESS = 24, 0.2
# Prefilter: only matching texts can have findings. Separators are allowed between a name's words.
_ANY_NAME = "|".join("[-_.0-9]*".join(term) for term in _SENSITIVITY)
_ANY_SIGN = "|".join([*_BASE_PATTERNS, URL_PASSWORD_PATTERN, f"(?i:{_ANY_NAME})"])

_FINDING = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "score": pa.float64(),
        "match_start": pa.int64(),
    }
)
_FINDINGS = "array<struct<kind: string, start: bigint, end: bigint, score: double, match_start: bigint>>"


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    score: float
    match_start: int


def find_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add a ``secrets`` column with each finding's ``kind``, ``start``, ``end`` and ``score``.

    Offsets are in code points and ``end`` is exclusive. Findings are sorted by ``start``, then in
    ``KINDS`` order. Base findings may overlap, and a literal contained in one is not reported
    separately. Base findings are always reported. They score 1, or 0.2 if they look like a function
    call, a decimal fraction or a labelled checksum.

    ``start`` is the offset of the secret itself. ``match_start`` is the offset of the full match:
    the start of the keyword for ``assign``, and equal to ``start`` for the other kinds.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        findings = {
            row: scan_text(text, min_score)
            for row, text in _iter_candidate_texts(texts)
        }
        return pa.array(
            [findings.get(row, []) for row in range(len(texts))], pa.list_(_FINDING)
        )

    return docs.withColumn(
        "secrets", apply_kernel(scan_batch, valid_utf8_text(), _FINDINGS)
    )


def mask_secrets(
    docs: DataFrame, mask: str = "[REDACTED]", min_score: float = 0.5
) -> DataFrame:
    """Replace each finding in ``text`` with ``mask``, and update ``n_chars`` if present.

    Only findings scoring at least ``min_score`` are masked, and overlapping findings are merged
    into a single mask. Rows with nothing to mask are unchanged.
    """
    masked_col = unused_column_name(docs)
    updates = {"text": F.coalesce(masked_col, "text")}
    if "n_chars" in docs.columns:
        length = F.length(masked_col).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.coalesce(length, "n_chars")
    masked_text = apply_kernel(
        partial(_mask_batch, mask, min_score), valid_utf8_text(), "string"
    )
    return (
        docs.withColumn(masked_col, masked_text).withColumns(updates).drop(masked_col)
    )


def scan_text(text: str, min_score: float = 0.5) -> list[Finding]:
    """Return the findings for a single text."""
    literal_scores = _score_literals(text, min_score)
    base_findings = [
        Finding(
            kind,
            *match.span(1),
            score=1.0 if match.span(1) in literal_scores else _score_match(kind, match),
            match_start=match.start(),
        )
        for kind, pattern in zip(BASE_KINDS, _BASE_PATTERNS)
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= _SHORTEST_SECRET
    ]
    base_findings.sort(key=_finding_sort_key)
    starts = [x.start for x in base_findings]
    max_ends = [0, *accumulate((x.end for x in base_findings), max)]
    literal_findings = [
        Finding("literal", start, end, score, match_start=start)
        for (start, end), score in literal_scores.items()
        if max_ends[bisect_right(starts, start)] < end
    ]
    return sorted(base_findings + literal_findings, key=_finding_sort_key)


def sensitivity(name: str) -> float:
    """Score from 0 to 1 how likely a variable or key with this name is to hold a secret."""
    words = [word.lower() for word in _NAME_WORDS.findall(name)]
    if not words or words[-1] in _DESCRIPTIVE_ENDINGS or "public" in words:
        return 0.0
    terms = [*words, *map("".join, pairwise(words))]
    return max(
        _SENSITIVITY.get(term) or _SENSITIVITY.get(term.removesuffix("s"), 0.0)
        for term in terms
    )


def plausibility(value: Value) -> float:
    """Score from 0 to 1 how much a value looks like a secret, based on its character classes."""
    if value.length < _SHORTEST_SECRET or _PLACEHOLDER.fullmatch(value.content):
        return 0.0
    if _PASSPHRASE.fullmatch(value.content):
        return 0.8
    is_code_or_prose = not value.is_quoted and _IDENTIFIER.fullmatch(value.content)
    return 0.0 if is_code_or_prose else min(2 + len(value.kinds), 5) / 5


def _score_match(kind: str, match: re.Match) -> float:
    """Score a base finding as 1, or lower if its context suggests a false positive."""
    text, (start, end) = match.string, match.span(1)
    if kind == "hex":
        is_digest = _NAMES_DIGEST.search(text, max(start - _DIGEST_REACH, 0), start)
        return _HARMLESS if is_digest or _DECIMALS.fullmatch(text, start, end) else 1.0
    return (
        _HARMLESS
        if kind == "assign" and _CALLED.fullmatch(text, start, end + 1)
        else 1.0
    )


def _score_literals(text: str, min_score: float) -> dict[tuple[int, int], float]:
    """Map each literal's span to its highest assignment score, if at least ``min_score``."""
    # Cache scores so that a long constant assigned many times is scanned only once.
    score_name = cache(sensitivity)
    score_value = cache(plausibility)
    scored_values = [
        (score, value)
        for name, value in iter_assignments(text)
        if (score := score_name(name) * score_value(value)) >= min_score
    ]
    # The highest scores are popped first, so each value only needs to be traversed once.
    stack = sorted(scored_values, key=lambda entry: entry[0])
    scores = {}
    while stack:
        score, value = stack.pop()
        if value not in scores:
            scores[value] = score
            stack += [(score, part) for part in value.parts]
    return {value.span: score for value, score in scores.items() if value.span}


def _iter_candidate_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    rows = np.flatnonzero(pc.match_substring_regex(texts, _ANY_SIGN))
    return zip(rows.tolist(), texts.take(rows).to_pylist())


def _mask_batch(mask: str, min_score: float, texts: pa.Array) -> pa.Array:
    """Return the masked texts, with null for texts that have nothing to mask."""
    masked: list[str | None] = [None] * len(texts)
    for row, text in _iter_candidate_texts(texts):
        unmasked_parts, max_end = [], 0
        for finding in (x for x in scan_text(text, min_score) if x.score >= min_score):
            if finding.start > max_end or not unmasked_parts:
                unmasked_parts.append(text[max_end : finding.start])
            max_end = max(max_end, finding.end)
        if unmasked_parts:
            masked[row] = mask.join([*unmasked_parts, text[max_end:]])
    return pa.array(masked, pa.string())


def _finding_sort_key(finding: Finding) -> tuple[int, int]:
    return finding.start, KINDS.index(finding.kind)
