from __future__ import annotations

import random
from itertools import pairwise

from gradframe.llm import queries
from gradframe.llm.license_templates import NOTICES, TEMPLATES, Template
from gradframe.llm.licenses import scan_licenses
from tests.llm.support import (
    assert_no_python_udfs,
    random_words,
    plain_words,
    table,
    with_columns,
)
from tests.support.frames import assert_rows, read_stored_rows, collect_tuples


def excerpts(templates, length):
    for template in templates:
        words = plain_words(template.text)
        for start in range(0, len(words) - length, length // 2):
            yield template, words[start : start + length]
        yield template, words[-length:]


def brute_force_license_scan(text, templates, min_percent=80, stride=48):
    words, notices = plain_words(text), set()
    bigrams = list(pairwise(words))
    vocabulary = set(words)
    for template, excerpt in excerpts(templates, stride):
        excerpt_bigrams = set(pairwise(excerpt))
        if vocabulary.isdisjoint(excerpt):
            continue
        if template.verbatim or len(excerpt) == 1:
            starts = (
                i for i in range(len(words)) if words[i : i + len(excerpt)] == excerpt
            )
            match_fields = template.label, template.verbatim, 1.0
            notices |= {(i, i + len(excerpt), *match_fields) for i in starts}
            continue
        for start in range(0, len(bigrams), stride):
            block = bigrams[start : start + 2 * stride]
            if 100 * len(
                common := excerpt_bigrams.intersection(block)
            ) >= min_percent * len(excerpt_bigrams):
                positions = [
                    i
                    for i, bigram in enumerate(block, start)
                    if bigram in excerpt_bigrams
                ]
                containment = len(common) / len(excerpt_bigrams)
                notices.add(
                    (
                        positions[0],
                        positions[-1] + 2,
                        template.label,
                        False,
                        containment,
                    )
                )
    return len(words), sorted(notices)


def perturb_text(text):
    return " ".join(
        "other" if i % 15 == 7 else word for i, word in enumerate(text.split())
    )


def run_license_scan(*args):
    rows = collect_tuples(scan_licenses(*args))
    return [
        (doc_id, n_words, [tuple(notice.values()) for notice in notices])
        for doc_id, n_words, notices in rows
    ]


def test_sample_matches_brute_force(spark, sample_dir):
    result = queries.document_licenses(spark, sample_dir)
    expected = []
    for row in read_stored_rows(sample_dir, "documents"):
        n_words, notices = brute_force_license_scan(row["text"], TEMPLATES)
        verbatim = [notice for notice in notices if notice[3]]
        start_bounds = (verbatim[0][0], verbatim[-1][0]) if verbatim else (None, None)
        labels = [
            ",".join(sorted({notice[2] for notice in group}))
            for group in (verbatim, notices)
        ]
        score = max((notice[4] for notice in notices), default=0.0)
        expected.append(
            (row["doc_id"], n_words, len(verbatim), *start_bounds, *labels, score)
        )
    assert {"mit", "apache-2.0", "cc-by,cc-by-nc"} <= {row[6] for row in expected}
    assert_rows(result, expected)
    assert_no_python_udfs(result)


def test_candidate_filters_preserve_all_matches_on_small_vocabulary(spark, either_way):
    rng = random.Random(0)

    def random_text(size):
        return " ".join(rng.choices("aAbcdé", [5, 3, 3, 2, 1, 1], k=size))

    templates = [
        Template(f"t{n}", random_text(2 + n % 7), verbatim=n % 3 == 0)
        for n in range(21)
    ]
    templates += [Template(f"size{size}", random_text(size)) for size in (1, 9, 12, 30)]
    rows = [(n, random_text(n)) for n in range(120)]
    expected = [
        (doc_id, *brute_force_license_scan(text, templates, 60, 8))
        for doc_id, text in rows
    ]
    assert_rows(run_license_scan(table(spark, rows), templates, 60, 8), expected)


def test_reworded_notice_and_edge_case_rows(spark):
    notice = (
        " * Permission is hereby granted, free of charge, to any company obtaining\n"
        " * a copy of this software and associated documentation files"
    )
    rows = [
        (1, notice),
        (1, notice),
        (None, "CC-BY cc_by"),
        (None, None),
        (2, ""),
        (3, "cc"),
    ]
    rows.append((4, "of the " * 200_000 + "ALL rights reserved"))
    result = run_license_scan(
        with_columns(table(spark, rows), "row", "words", "token", "notices")
    )
    assert_rows(
        result,
        [(doc_id, *brute_force_license_scan(text, TEMPLATES)) for doc_id, text in rows],
    )
    assert [notices[0][2] for doc_id, _, notices in result if doc_id == 1] == [
        "mit",
        "mit",
    ]


def test_detects_spdx_identifiers_abbreviations_and_reworded_notices(spark):
    labels_by_text = {
        "// SPDX-License-Identifier: GPL-3.0-only": {"gpl"},
        "# SPDX-License-Identifier: BSD-3-Clause": {"bsd"},
        "GPLv3": {"gpl"},
        "under the Eclipse Public License 2.0 or the LGPLv2": {"epl", "lgpl"},
        "We run Apache 2.0 with zlib at MIT.": set(),
    }
    rows = sorted(
        run_license_scan(
            table(spark, enumerate([*labels_by_text, perturb_text(NOTICES["zlib"][0])]))
        )
    )
    assert [{notice[2] for notice in notices} for *_, notices in rows] == [
        *labels_by_text.values(),
        {"zlib"},
    ]
    assert all(0.8 <= notice[4] < 1 for notice in rows[-1][2])


def test_matches_long_templates_from_dataframe(spark):
    words = random_words(1000, 0)
    full_text = " ".join(words)
    template_rows = [
        ("own", full_text),
        ("own", full_text),
        ("blank", "..."),
        ("none", None),
        (None, "a b"),
    ]
    rows = [
        (1, perturb_text(full_text)),
        (2, " ".join(words[500:580])),
        (3, " ".join(words[:20])),
    ]
    rows.append((4, "a b"))
    result = sorted(
        run_license_scan(
            table(spark, rows), table(spark, template_rows, "label string, text string")
        )
    )
    assert_rows(
        result,
        [
            (n, *brute_force_license_scan(text, [Template("own", full_text)]))
            for n, text in rows
        ],
    )
    assert [bool(notices) for *_, notices in result] == [True, True, False, False]


def test_empty_table(spark):
    assert run_license_scan(table(spark, [])) == []
