"""Detect and mask secrets: fixed-pattern matches and hard-to-guess values in credential contexts."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from gridloom.llm.frames import passthrough_struct, text_or_empty
from gridloom.llm.guess_cost import COMMON_WORDS, GuessModel, Segment
from gridloom.sources.literals import struct_type

_IGNORE_CASE_FLAGS = re.ASCII | re.IGNORECASE
# Maps each fixed kind to its pattern and minimum value length.
FIXED_KINDS = {
    "assign": (
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            _IGNORE_CASE_FLAGS,
        ),
        8,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile("([0-9a-f]{32,})"), 32),
}
HEURISTIC_KIND = "password"
KINDS = (*FIXED_KINDS, HEURISTIC_KIND)

# Labels that always indicate a credential. _SECRET_LABELS adds those that also appear in prose.
_UNAMBIGUOUS_LABELS = (
    r"pass(?:word|wd|phrase|code|wort)|pwd|[_.-](?:pass|secret|token)|kennwort|mot de passe"
    r"|contraseña|(?:api|access|auth|private|secret)[_ -]?key"
)
_SECRET_LABELS = rf"{_UNAMBIGUOUS_LABELS}|secret|token|credentials?"
# Long enough for the longest label plus a quote and a separator.
_LABEL_LENGTH = 16
_VALUE = r"""(?:"([^"\n]+)"|'([^'\n]+)'|["']?([^\s"']*[^\s"'.,;:)\]}]))"""
# Ignore plain words in prose: a value needs a quote, a digit, a symbol, or an internal capital or
# punctuation mark. Accepting internal colons also keeps the search linear on a long run of labels.
_NOT_PROSE = r"""(?=["']|\S*?(?:[\d@#$%&*_+=/]|(?-i:[a-z][A-Z])|\S[!?^~-]\w|\S:\S))"""
_NOT_CLI_FLAG = r"(?!(?-i:--[a-z][a-z-]*)[.,;:)\]}]*(?!\S))"
# Contexts where a credential is expected. The last matched group captures the value.
CONTEXT_PATTERNS = tuple(
    re.compile(pattern, _IGNORE_CASE_FLAGS)
    for pattern in (
        rf"""(?:{_SECRET_LABELS})["']?[ \t]*(?:(?::=|=>|=)[ \t]*|:[ \t]*{_NOT_PROSE}){_VALUE}""",
        rf"""(?:{_UNAMBIGUOUS_LABELS})["']?[ \t]*:(?![:=])[ \t]*{_VALUE}""",
        rf"""(?:--(?:{_SECRET_LABELS})|authorization["']?[ \t]*[:=][ \t]*["']?bearer) +{_NOT_CLI_FLAG}{_VALUE}""",
        rf"(?:(?:{_SECRET_LABELS}) (?:is|was|ist|est|es):?|bearer) +{_NOT_PROSE}{_VALUE}",
        r"://[^\s:/@]+:([^\s/@]+)@",
    )
)
# Variables, templates and function calls reference a secret without exposing its value.
INDIRECT_VALUE_PATTERN = re.compile(
    r"\$[{(]|\$[A-Z_]+$|\{\{|<[\w -]+>|%\(|[A-Za-z_][A-Za-z_.]*[(\[](?:$|[A-Za-z_]+$)"
)
# Matches every text the detection patterns above can match, and runs in linear time.
PREFILTER_PATTERN = rf"(?i:{_SECRET_LABELS}|bearer )|AKIA|[0-9a-f]{{32}}|://[^\s:/@]+:"

MASK = "[SECRET]"
FINDINGS_SCHEMA = """
    secrets array<struct<
        kind: string, start: bigint, end: bigint, log_guesses: double, patterns: string, match_start: bigint
    >>,
    masked string
"""


def scan_secrets(
    documents: DataFrame,
    min_log_guesses: float = 6.0,
    words: Iterable[str] = COMMON_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Add the detected ``secrets`` and a ``masked_text`` column with their values replaced by ``[SECRET]``.

    Each secret has a ``kind`` and its value's ``start`` and exclusive ``end``, in code points. Secrets are
    sorted by start, then kind, and may overlap. Three kinds use fixed patterns: a value assigned to a
    key such as "token", an access key id, and a long hex string. ``match_start`` is the start of the
    full match: the key name for an assignment, otherwise ``start``. Only values are masked.

    The "password" kind covers any other value in a credential context that takes at least
    ``10 ** min_log_guesses`` guesses for an attacker who knows ``words``, dates, repeats and keyboard
    walks. This excludes placeholders such as "changeme". These findings include ``log_guesses`` and the
    ``patterns`` of the lowest-cost segmentation. Plain unquoted words are ignored where the context may
    be prose (after "the password is" or "secret:"), but are considered after "pwd:" or "--password".

    Null or empty text has no secrets and is returned unchanged. Each row is scanned independently and
    in full, without a shuffle. Existing ``secrets`` and ``masked_text`` columns are replaced.
    """
    model = GuessModel(words)
    schema = struct_type(FINDINGS_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def scan(texts: pa.Array) -> pa.Array:
        is_candidate = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        findings = [{"secrets": []}]
        for index in np.flatnonzero(is_candidate):
            text = texts[index].as_py()
            secrets = find_secrets(text, model, min_log_guesses)
            findings.append(
                {
                    "secrets": secrets,
                    "masked": "".join(_iter_masked_parts(text, secrets)),
                }
            )
        return pa.array(findings, arrow_type).take(
            np.cumsum(is_candidate) * is_candidate
        )

    scanned = documents.select(
        passthrough_struct(documents, ("secrets", "masked_text")),
        F.col(text_column).cast("string").alias("original"),
        scan(text_or_empty(text_column)).alias("found"),
    )
    return scanned.select(
        "row.*",
        "found.secrets",
        F.coalesce("found.masked", "original").alias("masked_text"),
    )


def find_secrets(text: str, model: GuessModel, min_log_guesses: float) -> list[dict]:
    """Return the secrets in ``text``, sorted by start, kind and end."""
    secrets = [
        {
            "kind": kind,
            "start": match.start(1),
            "end": match.end(1),
            "match_start": match.start(),
        }
        for kind, (pattern, min_length) in FIXED_KINDS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    candidate_spans = {
        span for pattern in CONTEXT_PATTERNS for span in _value_spans(pattern, text)
    }
    end_by_start = {
        secret["start"]: secret["end"]
        for secret in sorted(secrets, key=lambda s: s["end"])
    }
    for start, end in candidate_spans:
        if end_by_start.get(start, start) >= end or INDIRECT_VALUE_PATTERN.match(
            value := text[start:end]
        ):
            continue
        log_guesses, segments = model.cheapest(value)
        if log_guesses >= min_log_guesses and not _is_placeholder(value, segments):
            patterns = "+".join(segment.pattern for segment in segments)
            span = {"start": start, "end": end, "match_start": start}
            secrets.append(
                {
                    "kind": HEURISTIC_KIND,
                    **span,
                    "log_guesses": log_guesses,
                    "patterns": patterns,
                }
            )
    return sorted(
        secrets,
        key=lambda secret: (
            secret["start"],
            KINDS.index(secret["kind"]),
            secret["end"],
        ),
    )


def _value_spans(pattern: re.Pattern, text: str) -> Iterator[tuple[int, int]]:
    """The values in a context. An unquoted one may end in the next one's label, as in "password: pwd: x"."""
    position = last_end = 0
    while match := pattern.search(text, position):
        start, end = match.span(match.lastindex)
        if end > last_end:
            yield start, end
            last_end = end
        position = match.end() if match.end() > end else max(start, end - _LABEL_LENGTH)


def _is_placeholder(value: str, segments: list[Segment]) -> bool:
    """Return whether a value contains only dictionary words and separators, such as "your_key_here"."""
    return all(
        seg.pattern == "word" or not value[seg.start : seg.end].strip("_-. ")
        for seg in segments
    )


def _iter_masked_parts(text: str, secrets: list[dict]) -> Iterator[str]:
    """Yield the parts of the masked text, merging overlapping secrets into a single mask."""
    last_end = 0
    for secret in secrets:
        if secret["start"] >= last_end:
            yield text[last_end : secret["start"]] + MASK
        last_end = max(last_end, secret["end"])
    yield text[last_end:]
