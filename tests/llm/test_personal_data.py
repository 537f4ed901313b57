"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from filmlake.llm import queries, recipe
from filmlake.llm.pii import boosting
from filmlake.llm.pii.examples import generate_synthetic_examples
from filmlake.llm.pii.redaction import detect_pii_spans, redact_pii
from filmlake.llm.pii.training import find_precision_threshold
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_rows,
    uses_python_udf,
    read_sample_rows,
)
from tests.support import assert_same_rows, make_df, collect_rows


def digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(digits(value)))
    )
    return 14 <= len(digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(digits(value)) <= 15,
    ),
}


def find_expected_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return recipe.build_pii_model(spark)


def redact(spark, model, texts):
    redacted = make_corpus_df(spark, list(enumerate(texts))).select(
        "doc_id", redact_pii(model)
    )
    return [text for _, text in sorted(collect_rows(redacted))]


def test_base_spans_match_reference_rules(spark, model):
    fragments = [
        *"@.-+_ ()\n0129a🙂é",
        *[
            "a@b.c",
            "x.y",
            "1.2.3.4",
            "256",
            "0001",
            "9" * 30,
            "4111 1111 1111 1111",
            "4111111111111111",
        ],
        *["+1 (555) 555-0100", "+4", "30569309025904"],
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    for text, spans in (
        make_corpus_df(spark, list(enumerate(texts)))
        .select("text", detect_pii_spans(model))
        .collect()
    ):
        assert [
            span[:3] for span in spans if span.kind in REFERENCE_RULES
        ] == find_expected_spans(text), text


def test_classifies_candidates_by_format_and_context(spark, model):
    hex_key = "3f9a1c0e5b7d2468ace013579bdf2468ace01357"
    expected_redactions = {
        "Write to ann [at] example [dot] org today": "Write to [MAILBOX] today",
        "From rené.b@example.org, with thanks": "From [MAILBOX], with thanks",
        "Call (555) 555-0142 now": "Call [TELEPHONE] now",
        "so +1 (555) 555-0142 192.0.2.17 did": "so [TELEPHONE] [IP] did",
        "SSN: 000-12-3456.": "SSN: [NATIONAL_ID].",
        "my card 1234567812345678 expired": "my card [ACCOUNT] expired",
        "Pay to DE00 1234 5678 1234 5678 90 soon": "Pay to [IBAN] soon",
        "seen from 2001:db8:85a3::7334 twice": "seen from [IPV6] twice",
        f'token = "{hex_key}"': 'token = "[SECRET]"',
        "\ufeff🙂 a@b.c\ufeff and 192.0.2.1🙂": "\ufeff🙂 [EMAIL]\ufeff and [IP]🙂",
    }
    clean_texts = [
        "my order 1234567812345678 arrived",
        f"see commit {hex_key} for that",
        "At 12:30:45 on 2024-05-17, about 12 345 678 people saw pi as 3.141592653589794.",
        "ISBN 9780000000002, licensed under CC BY-NC 4.0.",
    ]
    assert redact(spark, model, [*expected_redactions, *clean_texts]) == [
        *expected_redactions.values(),
        *clean_texts,
    ]


def test_number_without_context_is_redacted_only_if_luhn_valid(spark, model):
    rng = random.Random(0)
    numbers = [str(rng.randrange(10**15, 10**16)) for _ in range(300)]
    # Two consecutive numbers are too long for the base pattern, so the result depends only on the model.
    redacted = redact(
        spark, model, [f"then {number} 1234567812345678 came" for number in numbers]
    )
    assert redacted == [
        f"then {'[ACCOUNT]' if is_card(n) else n} 1234567812345678 came"
        for n in numbers
    ]


def test_high_recall_and_few_false_positives_on_unseen_examples(spark, model):
    rows = (
        generate_synthetic_examples(spark, 2000, seed=1)
        .select("spans", detect_pii_spans(model).alias("found"))
        .collect()
    )
    detected = [
        any(span.start <= start and end <= span.end for span in row.found)
        for row in rows
        for start, end in row.spans
    ]
    false_positives = [
        any(span.kind not in REFERENCE_RULES for span in row.found)
        for row in rows
        if not row.spans
    ]
    assert np.mean(detected) > 0.95 and np.mean(false_positives) < 0.03


def test_handles_edge_case_and_adversarial_texts(spark, model):
    clean_texts = [text for _, text, _ in make_edge_case_rows()] + [
        "7" * 300_000,
        "1 " * 150_000,
        "a." * 150_000,
        "+1" + "(" * 300_000,
    ]
    many_emails = "é a@b.c " * 20_000
    long_email = "a@" + "b." * 100_000 + "c"
    assert redact(spark, model, [*clean_texts, many_emails, long_email]) == [
        *clean_texts,
        "é [EMAIL] " * 20_000,
        "[EMAIL]",
    ]
    assert redact(spark, model, []) == []


def test_personal_data_reports_base_spans_without_python_udfs(spark, sample_dir):
    result = queries.personal_data(spark, sample_dir)
    expected = []
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        spans = find_expected_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert_same_rows(result.drop("spans"), expected)
    assert not uses_python_udf(result)


def test_trees_to_sql_matches_predict(spark):
    features = np.random.default_rng(0).integers(10, size=(500, 3))
    labels = (features[:, 0] > 6) ^ (features[:, 2] < 3)
    trees = boosting.fit_trees(features, labels)
    features_df = make_df(
        spark, [(row,) for row in features.tolist()], "features array<int>"
    )
    margins = [
        row[0]
        for row in features_df.selectExpr(
            boosting.trees_to_sql(trees, "features")
        ).collect()
    ]
    assert margins == pytest.approx(boosting.predict(trees, features))
    assert ((np.array(margins) > 0) == labels).all()


def test_calibration_recovers_coefficients_and_threshold_meets_precision():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 4, 50_000)
    probabilities = 1 / (1 + np.exp(-(0.5 * margins - 1)))
    labels = rng.random(len(margins)) < probabilities
    assert boosting.fit_calibration(margins, labels) == pytest.approx(
        (0.5, -1), abs=0.05
    )
    threshold = find_precision_threshold(probabilities, labels, 0.9)
    assert (
        labels[probabilities >= threshold].mean()
        >= 0.9
        > labels[probabilities >= threshold - 0.01].mean()
    )
