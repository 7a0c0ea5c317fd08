"""Test secret detection and redaction. All keys and passwords here are fake."""

import hashlib
import math
import random
import string
import tracemalloc
from collections import Counter

import pytest

from hooptrace.llm import queries
from hooptrace.llm.secret_scan import (
    Scanner,
    find_secrets,
    redact_secrets,
    iter_window_entropies,
)
from tests.llm.support import (
    row_multiset,
    corpus_with_conflicting_columns,
    corpus,
    edge_case_rows,
)

RANDOM_KEY = "q7Zp2LxV9mKd4RtY8bNc3WfH6sJg"


def scan_secrets(text, scanner=Scanner()):
    return [(kind, text[start:end]) for kind, start, end in scanner.spans(text)]


@pytest.mark.parametrize("window", [1, 5, 20, 301])
def test_incremental_window_entropies_match_brute_force(window):
    text = "".join(random.Random(window).choices("aaaabcdefg", k=300))
    window_counts = [
        Counter(text[i : i + window]) for i in range(len(text) - window + 1)
    ]
    expected = [
        sum(n / window * math.log2(window / n) for n in counts.values())
        for counts in window_counts
    ]
    assert list(iter_window_entropies(text, window)) == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        ("🙂 API_Key' : 'hunter2hunter' ", [("assign", "hunter2hunter")]),
        ("password=elevenchars", []),
        # "secret" is consumed as the (too short) value of "token", so it cannot start a match.
        ("token: secret = hunter2hunter", []),
        ("to\N{KELVIN SIGN}en=hunter2hunter", []),
        ("AKIA" + "A" * 13 + " xAKIA" + "B" * 14, [("access", "AKIA" + "B" * 14)]),
        ("a" * 15 + " G" + "0" * 16, [("hex", "0" * 16)]),
        ("passwd=" + "ab" * 8 + ".", [("assign", "ab" * 8 + "."), ("hex", "ab" * 8)]),
        (f"Bearer {RANDOM_KEY}.", [("entropy", RANDOM_KEY)]),
        (f"secret={RANDOM_KEY}", [("assign", RANDOM_KEY)]),
        ("id 9F3A61C07BE24D85A1F6C39E", [("entropy", "9F3A61C07BE24D85A1F6C39E")]),
        (f"Bearer {RANDOM_KEY[:16]}.", [("entropy", RANDOM_KEY[:16])]),
        ("id 9F3A61C07BE24D85", [("entropy", "9F3A61C07BE24D85")]),
        ("id 0A0B0A0B0A0B0A0B", []),
    ],
)
def test_reports_expected_findings(text, expected):
    assert scan_secrets(text) == expected


def test_whole_match_includes_key_name_but_min_length_applies_to_value():
    text = f"🙂 API_Key' : '{'ab' * 8}' password=elevenchars"
    assert scan_secrets(text, Scanner(whole_matches=True)) == [
        ("assign", f"API_Key' : '{'ab' * 8}"),
        ("hex", "ab" * 8),
    ]


def test_sliding_window_detects_key_in_low_entropy_string():
    ((kind, matched_text),) = scan_secrets("x" * 300 + RANDOM_KEY + "x" * 300)
    assert (
        kind == "entropy"
        and RANDOM_KEY in matched_text
        and len(matched_text) < len(RANDOM_KEY) + 12
    )


@pytest.mark.parametrize(
    "harmless",
    [
        "Blockwitzsprungdachmeyer",
        "/usr/lib/python3/quick_brown_fox",
        "parseQuickBrownFoxJumpedLazy",
        string.ascii_letters,
        f"sha256-{RANDOM_KEY}",
    ],
)
def test_allow_list_suppresses_entropy_false_positives(harmless):
    assert scan_secrets(harmless, Scanner(allow_list=()))
    assert not scan_secrets(harmless)


def test_allow_list_does_not_suppress_known_formats():
    assert scan_secrets("token=" + "x" * 30, Scanner(allow_list=[".*"])) == [
        ("assign", "x" * 30)
    ]


@pytest.mark.parametrize(
    "alphabet", ["0123456789ABCDEF", string.ascii_letters + "0123456789+/"]
)
def test_detects_random_keys_with_high_recall(alphabet):
    rng = random.Random(0)
    assert (
        sum(
            bool(scan_secrets("".join(rng.choices(alphabet, k=32)))) for _ in range(500)
        )
        >= 490
    )


@pytest.mark.parametrize("length", range(16, 21))
@pytest.mark.parametrize(
    "letters", ["ABCDEF", string.ascii_uppercase, string.ascii_letters + "+/"]
)
def test_detects_full_span_of_short_random_keys_with_high_recall(letters, length):
    rng = random.Random(length)
    keys = ["".join(rng.choices(string.digits + letters, k=length)) for _ in range(500)]
    assert sum(("entropy", key) in scan_secrets(f"Bearer {key}") for key in keys) >= 485


def test_handles_edge_case_rows_and_redacts_secrets(spark):
    rows = [
        *edge_case_rows(),
        (40, edge_case_rows()[-1][1] + f" é token={'ab' * 8}z {RANDOM_KEY}!"),
    ]
    docs = corpus_with_conflicting_columns(spark, rows)
    findings = find_secrets(docs, keep=["doc_id", "secrets"]).collect()
    assert sorted(len(row.secrets) for row in findings) == [0] * len(
        edge_case_rows()
    ) + [3]
    redacted = redact_secrets(docs).filter("doc_id = 40").first()
    assert (
        redacted.text.endswith(" é token=[SECRET] [SECRET]!")
        and redacted.secrets == "mine"
    )
    assert find_secrets(corpus(spark, [])).isEmpty()


def test_query_returns_secret_spans(spark, tmp_path):
    rows = [(1, f"é token={'ab' * 8} {RANDOM_KEY}"), (2, None)]
    docs = corpus(spark, rows, lang=[None] * 2, source=[None] * 2, n_chars=[None] * 2)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pattern_spans = "assign:2:24,hex:8:24"
    assert set(row_multiset(queries.secret_spans(spark, str(tmp_path)), "*")) == {
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},entropy:25:53",
            1,
        ),
        (2, 0, 0, 0, hashlib.sha256().hexdigest(), "", 0),
    }


def test_long_high_entropy_blob_yields_one_finding_with_bounded_memory():
    blob = RANDOM_KEY * 2_000
    Scanner().spans(RANDOM_KEY)
    tracemalloc.start()
    spans = Scanner().spans(blob)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert spans == [("entropy", 0, len(blob))]
    assert peak_bytes < 4 * len(blob)
