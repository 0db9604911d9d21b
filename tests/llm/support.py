"""Synthetic corpora and reference implementations of logic shared by the corpus operators."""

from __future__ import annotations

import random
import re
import string

from gradframe.arrow import dataframe_from_rows
from tests.support.frames import get_query_plan

DOCUMENT_SCHEMA = "doc_id bigint, text string"
LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark, rows, schema=DOCUMENT_SCHEMA, partitions=3):
    return dataframe_from_rows(spark, list(rows), schema).repartition(partitions)


def with_columns(df, *names):
    """Add columns whose names might collide with an operator's internal columns."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))


def assert_no_python_udfs(df):
    assert not re.search("Python|Pandas|Arrow", get_query_plan(df))


def random_words(count, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase + "éß", k=rng.randint(2, 12)))
        for _ in range(count)
    ]


def replace_random_words(words, n_edits, seed):
    """Return a copy of ``words`` with ``n_edits`` randomly chosen words replaced."""
    words = list(words)
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"changed{seed}x{index}"
    return words


def spaced_words(text):
    return re.findall(r"[^ \t-\r]+", (text or "").translate(LOWER_CASE))


def plain_words(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").translate(LOWER_CASE))


def reference_components(ids, edges):
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
