"""Tests for secret detection and masking. All credentials in this module are fake."""

import hashlib
import random
import re
from functools import cache

import pytest

from gridloom.llm.guess_cost import CHARACTER_COST, SEGMENT_BOUNDARY_COST, GuessModel
from gridloom.llm.queries import document_secrets
from gridloom.llm.secret_scan import find_secrets, scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

MODEL = GuessModel()
HEX = "0a1b2c3d" * 4
ACCESS = "AKIA" + "MADEUP" * 2


@pytest.mark.parametrize(
    "value, patterns",
    [
        ("", []),
        ("P@ssw0rd", ["word"]),
        ("Summer2019", ["word", "date"]),
        ("24.12.1987", ["date"]),
        ("xk7xk7xk7xk7", ["repeat"]),
        ("zxcvbnm,./", ["keyboard"]),
        ("lmnopqrs", ["sequence"]),
        ("dragonQ8z%vT1m", ["word", "brute_force"]),
    ],
)
def test_each_pattern_is_recognised(value, patterns):
    assert [segment.pattern for segment in MODEL.cheapest(value)[1]] == patterns


@pytest.mark.parametrize("seed", range(30))
def test_segmentation_has_minimum_cost(seed):
    value = "".join(
        random.Random(seed).choices(
            ["pass", "word", "1999", "asdf", "aaa", "K", "#", "12", "my"], k=6
        )
    )
    matches = list(MODEL.matches(value))

    @cache
    def get_min_cost(start):
        brute_force_options = [
            (end, (end - start) * CHARACTER_COST)
            for end in range(start + 1, len(value) + 1)
        ]
        options = brute_force_options + [
            (match.end, match.cost) for match in matches if match.start == start
        ]
        return min(
            (cost + SEGMENT_BOUNDARY_COST + get_min_cost(end) for end, cost in options),
            default=-SEGMENT_BOUNDARY_COST,
        )

    cost, segments = MODEL.cheapest(value)
    assert cost == pytest.approx(get_min_cost(0))
    assert "".join(value[segment.start : segment.end] for segment in segments) == value


@pytest.mark.parametrize(
    "text, expected",
    [
        ("pwd: Vq7#kL9!zp2X.", [("password", "Vq7#kL9!zp2X")]),
        ("The password is t9$Gm2x&Qv4r, he said", [("password", "t9$Gm2x&Qv4r")]),
        ("db://bob:Zr8nW3yKq5Tp@host", [("password", "Zr8nW3yKq5Tp")]),
        ("passphrase = 'plinth ovary quux'", [("password", "plinth ovary quux")]),
        (
            "token=Hq7zR2mX9#vB4!k",
            [("assign", "Hq7zR2mX9"), ("password", "Hq7zR2mX9#vB4!k")],
        ),
        ("pwd=Summer2019! pwd=your_api_key_here", [("password", "Summer2019!")]),
        ("One secret: nobody knows. Credentials: Engineering.", []),
        ("password=changeme", [("assign", "changeme")]),
        (
            "pwd=changeme123 pwd=************ pwd=qwertyuiop pwd=${DB_PASSWORD_XQ} pwd=os.getenv(",
            [],
        ),
        (
            "The password is something nobody remembers, and Vq7#kL9!zp2X has no context.",
            [],
        ),
    ],
)
def test_password_detection_requires_high_guess_cost_and_credential_context(
    text, expected
):
    assert [
        (secret["kind"], text[secret["start"] : secret["end"]])
        for secret in find_secrets(text, MODEL, 6)
    ] == expected


# Fake credentials.
@pytest.mark.parametrize(
    "context, value",
    [
        ("pwd: ", "xkqzvbnmwprt"),
        ("login --password ", "xkqzvbnmwprt"),
        ("login --token ", "xkqzvbnmwprt"),
        ("DB_PASS: ", "xkqzvbnmwprt"),
        ("access key: ", "xkqzvbnmwprt"),
        ("Authorization: Bearer ", "xkqzvbnmwprt"),
        ("passphrase: ", "plinth-ovary-quux"),
        ("password: ", "Tiger!Moonbeam"),
        *(("The password is ", f"Tiger{symbol}Moonbeam") for symbol in "!?^~-:"),
        ("The token is ", "xkqzvbnmwprt" * 10 + "7"),
        ("password: pwd: ", "xkqzvbnmwprt"),
        ("secret: a-token: ", "Vq7#kL9!zp2X"),
        ("login --token --password ", "xkqzvbnmwprt"),
    ],
)
def test_detects_hard_to_guess_values_without_requiring_early_digit(context, value):
    text = f"{context}{value} and so on"
    assert [
        text[secret["start"] : secret["end"]] for secret in find_secrets(text, MODEL, 6)
    ] == [value]


@pytest.mark.parametrize(
    "text",
    [
        "pwd: changeme",
        "login --password --dry-run",
        "Password::generate",
        "The secret is friendship! The password was forgotten?",
        "The bearer receives nothing.",
    ],
)
def test_ignores_placeholders_flags_and_prose(text):
    assert find_secrets(text, MODEL, 6) == []


def fixed_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    detectors = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
        for order, (kind, pattern, group, min_length) in enumerate(detectors)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(spans)]


def test_fixed_pattern_detectors_match_reference_regexes(spark, tmp_path):
    fragments = [
        "Token",
        "toKen",
        "API_KEY",
        "apikey",
        "=",
        ": ",
        '"',
        "😀",
        " ",
        HEX,
        HEX[1:],
        ACCESS,
        "AKIA",
        "x",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(random.Random(seed).choices(fragments, k=25)) for seed in range(300)),
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = collect_by_id(document_secrets(spark, str(tmp_path)))
    for doc_id, spans in enumerate(map(fixed_spans, texts)):
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert actual[doc_id][:5] == (
            doc_id,
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert set(spans) <= set(actual[doc_id].spans.split(","))


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    texts = [f'😀 token = "{HEX}"', f"{ACCESS}TOKEN=abcdefgh", "token=Hq7zR2mX9#vB4!k"]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = collect_by_id(document_secrets(spark, str(tmp_path)))
    assert [actual[doc_id].spans for doc_id in range(3)] == [
        "assign:2:43,hex:11:43",
        "access:0:21,assign:16:30",
        "assign:0:15,password:6:21",
    ]
    assert actual[2].base_sha256 == hashlib.sha256(b"assign:0:15").hexdigest()


def test_masking_replaces_only_secrets(spark):
    long_text = generate_text(1, 100_000)
    secret_rows = [
        (1, f'{long_text} 😀 token = "{HEX}" and {ACCESS}.'),
        (2, "pwd=" + generate_text(2, 2000).replace(" ", "#") + "x"),
    ]
    clean_rows = [(None, text) for text in EDGE_CASE_TEXTS * 2]
    documents_df = with_conflicting_columns(
        documents(spark, secret_rows + clean_rows), "secrets", "found", "original"
    )
    scanned = scan_secrets(documents_df).collect()
    masked = {row.doc_id: row.masked_text for row in scanned if row.secrets}
    assert masked == {
        1: f'{long_text} 😀 token = "[SECRET]" and [SECRET].',
        2: "pwd=[SECRET]",
    }
    assert sum(
        row.masked_text == row.text and row.found == "extra" for row in scanned
    ) == len(clean_rows)
    assert scan_secrets(documents(spark, [])).collect() == []
