"""Test PII detection and redaction. All addresses, numbers, names and tokens here are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from gradframe.llm import queries
from gradframe.llm.pii import (
    SpanClassifier,
    estimate_reliabilities,
    find_personal_data,
    redact,
)
from gradframe.llm.pii_labelers import FINDERS, find_candidates
from tests.llm.support import assert_no_python_udfs, random_words, table, with_columns
from tests.support.frames import (
    assert_rows,
    get_query_plan,
    read_stored_rows,
    collect_tuples,
)


def digits(value):
    return [int(char) for char in value if char in "0123456789"]


def passes_luhn(value):
    terms = (
        sum(divmod(digit << i % 2, 10)) for i, digit in enumerate(digits(value)[::-1])
    )
    return 12 <= len(digits(value)) <= 19 and sum(terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_sample_matches_reference_patterns(spark, sample_dir):
    result = queries.personal_data(spark, sample_dir)
    expected = []
    for row in read_stored_rows(sample_dir, "documents"):
        spans = base_spans(row["text"])
        digest = hashlib.sha256(
            ",".join("{}:{}:{}".format(*span) for span in spans).encode()
        )
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        expected.append((row["doc_id"], *counts, digest.hexdigest()))
    assert_rows(result.drop("spans"), expected)
    assert_no_python_udfs(result)


def test_linear_time_patterns_match_reference_on_random_texts(spark):
    rng = random.Random(0)
    fragments = [*"a_@.+- ()😀\n1", "255", "256", "007.", "1.2."]
    fragments += ["x@y.z", "+49 30 ", "4111 1111 ", "0000"]
    rows = [(n, "".join(rng.choices(fragments, k=40))) for n in range(1500)]
    actual = {
        doc_id: [
            (span["kind"], span["start"], span["end"]) for span in spans if span["base"]
        ]
        for doc_id, spans in collect_tuples(find_personal_data(table(spark, rows)))
    }
    assert actual == {doc_id: base_spans(text) for doc_id, text in rows}
    assert {span[0] for spans in actual.values() for span in spans} == set(
        REFERENCE_RULES
    )


def test_labeler_votes_detect_additional_spans_without_false_positives(spark):
    redactions = {
        "\ufeff😀 to jo@mail.example, jo [at] mail [dot] example!": "\ufeff😀 to [EMAIL], [EMAIL]!",
        "Ask Mr. Zorblat Quux or Maria Vantongeren.": "Ask Mr. [PERSON] or [PERSON].",
        "Dear Hiroshi, Mr. Smith, Dr O'Neil's": "Dear [PERSON], Mr. [PERSON], Dr [PERSON]'s",
        "call (202) 555-0143 or +1 (202) 555-0143": "call [PHONE] or [PHONE]",
        "+1 (202) 555-0143 4111111111111111": "+1 [PHONE] [CARD]",
        "card number 4111 1111 1111 1112": "card number [CARD]",
        "ssn 078-05-1120, at 12 Willow Bend Road": "ssn [NATIONAL_ID], at [ADDRESS]",
        'token = "0123456789abcdef0123456789abcdef"': 'token = "[SECRET]"',
        "host 2001:db8::8a2e:370:7334 or 203.0.113.9": "host [IP] or [IP]",
    }
    non_pii_texts = [
        "The GNU General Public License, version 3.",
        "commit 0123456789abcdef0123456789abcdef",
        "order 4111111111111112 of version 1.2.3.400",
        "Dear Customer, or Dear Sirs:",
        "Purple Mountains are nice.",
    ]
    expected = redactions | {text: text for text in non_pii_texts}
    result = redact(table(spark, enumerate(expected)))
    assert_rows(result, enumerate(expected.values()))
    assert "hashpartitioning" not in get_query_plan(result)


def synthetic_mentions():
    """Yield texts with their person spans, if any. None of the names appear in a gazetteer."""
    rng = random.Random(1)
    words = [f"X{word}" for word in random_words(90, 1)]
    given_names = words[:30]
    surnames = words[30:60]
    non_names = words[60:]
    for _ in range(400):
        prefix = rng.choice(["we met Dr. ", "signed ", "it was ", "next to ", "so "])
        name = f"{rng.choice(given_names)} {rng.choice(surnames)}"
        yield f"{prefix}{name} today", [("person", len(prefix), len(prefix + name))]
        prefix = rng.choices(
            ["signed ", "the brand ", "it was ", "next to "], [1, 5, 20, 20]
        )[0]
        yield f"{prefix}{' '.join(rng.sample(non_names, 2))} today", []


def detect_spans(docs, classifier):
    return {
        (doc_id, span["kind"], span["start"], span["end"])
        for doc_id, spans in collect_tuples(find_personal_data(docs, classifier))
        for span in spans
    }


def test_fitted_classifier_detects_unlisted_names_missed_by_priors(
    spark, record_property
):
    texts, spans = zip(*synthetic_mentions())
    docs = table(spark, enumerate(texts))
    true_spans = {(n, *span) for n, doc_spans in enumerate(spans) for span in doc_spans}
    prior_spans, fitted_spans = (
        detect_spans(docs, SpanClassifier.fit(df)) for df in (docs.limit(0), docs)
    )
    precision = [
        len(predicted & true_spans) / len(predicted)
        for predicted in (prior_spans, fitted_spans)
    ]
    recall = [
        len(predicted & true_spans) / len(true_spans)
        for predicted in (prior_spans, fitted_spans)
    ]
    record_property("precision", precision)
    record_property("recall", recall)
    assert precision[1] >= max(precision[0], 0.95)
    assert recall[0] < 0.5 and recall[1] > 0.9


def test_redacts_names_from_gazetteer_table(spark):
    texts = ["Kevin Brown and Jessica Miller", "Purple Mountains", "Brown University"]
    gazetteer = [
        "Kevin",
        "Kevin",
        None,
        "",
        "Tom Miller",
        "Brown",
        *random_words(20_000, 0),
    ]
    docs = table(spark, enumerate(texts))
    classifier = SpanClassifier.fit(docs, table(spark, zip(gazetteer), "name string"))
    result = redact(docs, classifier)
    assert_rows(result, enumerate(["[PERSON] and [PERSON]", *texts[1:]]))
    assert "hashpartitioning" not in get_query_plan(result)


def test_all_spans_match_reference_detection_and_scoring(spark):
    rng = random.Random(2)
    fragments = [
        " ",
        " ",
        " ",
        ", ",
        "Mr. ",
        "Dear ",
        "Maria ",
        "Quux",
        "Zed ",
        "Bank",
        "call ",
        "😀",
    ]
    fragments += [
        "order ",
        "12 Elm Road",
        "202-555-0143",
        "+1 ",
        "x@y.z",
        "4" + 15 * "1",
    ]
    fragments += ["078-05-1120", " ssn 078-05-1120"]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(300)]
    docs = table(spark, enumerate(texts))
    model, expected = SpanClassifier.fit(docs), set()
    for doc_id, candidates in collect_tuples(
        docs.select("doc_id", find_candidates(F.col("text")).alias("all"))
    ):
        votes = {
            (span["start"], span["finder"]): span["evidence"] for span in candidates
        }
        max_end = 0
        matches = {
            (match.start(), finder_id): match
            for finder_id, finder in enumerate(FINDERS)
            for match in regex.finditer(finder.pattern, texts[doc_id])
        }
        assert matches.keys() == votes.keys()
        for (start, finder_id), match in sorted(matches.items()):
            finder, evidence, words = (
                FINDERS[finder_id],
                votes[start, finder_id],
                match[0].split(),
            )
            log_odds = np.dot(model.weights[finder_id], [1, *evidence])
            if finder.kind == "person":
                log_odds += np.mean(
                    [model.lexicon.get(word, 0) for word in (words[0], words[-1])]
                )
            if (finder.base and evidence[0] > 0) or (
                log_odds >= 0 and match.end() > max_end
            ):
                expected.add((doc_id, finder.kind, *match.span()))
                max_end = max(max_end, match.end())
    assert detect_spans(docs, model) == expected
    assert len({span[1] for span in expected}) >= 6


def test_expectation_maximisation_recovers_reliabilities():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.6, 0.8])
    labels = np.where(rng.random((40_000, 1)) < 0.25, 1, -1)
    votes = np.where(rng.random((40_000, 3)) < true_reliabilities, labels, -labels)
    votes *= rng.random(votes.shape) < 0.8
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimate, _ = estimate_reliabilities(patterns, counts, np.zeros(len(counts), bool))
    assert estimate == pytest.approx(true_reliabilities, abs=0.02)


def test_edge_case_and_very_long_texts(spark):
    adversarial_texts = [
        "a" * 300_000 + " @",
        "1 " * 150_000,
        "+" + "1" * 300_000,
        "Ab " * 100_000,
    ]
    expected = {None: None, "": "", "a@b.c é " * 20_000: "[EMAIL] é " * 20_000}
    expected |= {
        "a@" + "b." * 100_000: "[EMAIL].",
        **{text: text for text in adversarial_texts},
    }
    rows = [(None, text) for text in expected] + 2 * [(1, "a@b.c")]
    docs = with_columns(table(spark, rows), "spans", "finder")
    expected_rows = [(None, text) for text in expected.values()] + 2 * [(1, "[EMAIL]")]
    assert_rows(redact(docs), [(*row, "extra", "extra") for row in expected_rows])


def test_empty_table(spark):
    assert_rows(find_personal_data(table(spark, [])), [])
