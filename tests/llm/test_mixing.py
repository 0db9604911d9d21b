from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from gradframe.llm import queries
from gradframe.llm.mixing import plan_mix, build_training_order, with_sizes
from tests.llm.support import assert_no_python_udfs, spaced_words, table, with_columns
from tests.support.frames import (
    assert_rows,
    get_query_plan,
    settings,
    read_stored_rows,
    collect_tuples,
)

SIZED_DOCUMENT_SCHEMA = "doc_id bigint, source string, size bigint"


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights, capped = {name: (3, 1, 2)[i % 3] for i, name in enumerate(sources)}, {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        shares = {
            name: remaining_budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 2 * sizes[name] for name in uncapped if shares[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_meets_targets(rows):
    """Assert that each source's sampled word count matches its reference target.

    Each row holds the source, document size, source size, target and sampled word count.
    """
    sizes, sampled_totals = Counter(), Counter()
    for source, size, _, _, n_sampled in rows:
        sizes[source] += size
        sampled_totals[source] += n_sampled
    targets = reference_targets(sizes)
    for source, size, source_size, target, n_sampled in rows:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert (
            0 <= n_sampled <= 2 * size and abs(sampled_totals[source] - target) <= 0.5
        )


def test_sample_meets_targets_regardless_of_partition_count(spark, sample_dir):
    docs = {row["doc_id"]: row for row in read_stored_rows(sample_dir, "documents")}
    result = queries.source_mix(spark, sample_dir)
    rows = collect_tuples(result)
    sizes = [(doc_id, len(spaced_words(doc["text"]))) for doc_id, doc in docs.items()]
    assert_rows([row[:2] for row in rows], sizes)
    assert_meets_targets([(docs[row[0]]["source"], *row[1:5]) for row in rows])
    assert_no_python_udfs(result)
    assert "SinglePartition" not in get_query_plan(result)
    with settings(spark, {"spark.sql.shuffle.partitions": 37}):
        assert collect_tuples(queries.source_mix(spark, sample_dir)) == rows


def test_training_order_follows_weight_schedules(spark):
    rows = [(n, ["rising", "falling", None, "unnamed"][n % 4], 10) for n in range(8000)]
    schedules = {"rising": (0, 1, 2), "falling": (2, 1, 0), None: (0, 0, 1)}
    order = build_training_order(
        plan_mix(table(spark, rows, SIZED_DOCUMENT_SCHEMA), schedules, budget=0.675)
    ).collect()
    assert Counter(row.source for row in order) == {
        "rising": 2400,
        "falling": 2400,
        None: 600,
    }
    assert np.abs([row.position - 10 * i for i, row in enumerate(order)]).max() <= 30
    first_half = Counter(row.source for row in order[:2400])
    assert first_half == {"rising": 600, "falling": 1800}
    epochs = [row.epoch for row in order if row.source == "rising"]
    assert epochs == 2000 * [0] + 400 * [1]


def test_edge_case_rows_and_cascading_source_caps(spark):
    rows = [
        (1, None, "a b c"),
        (None, "b", None),
        (None, "B", " "),
        (2, "é", "x " * 300_000),
    ]
    rows += 3 * [(3, "", "x y")] + [
        (n, "😀\uffff"[n % 2], "w " * 9000 * n) for n in range(4, 9)
    ]
    docs = table(spark, rows, "doc_id bigint, source string, text string")
    docs = with_columns(docs, "size", "Target", "reads", "cell", "turn", "epoch", "a.b")
    plan = plan_mix(with_sizes(docs).drop("text"))
    assert_meets_targets(
        collect_tuples(plan.select("source", "size", "source_size", "target", "taken"))
    )
    order = build_training_order(plan).collect()
    assert {(row.cell, row["a.b"]) for row in order} == {("extra", "extra")}
    assert plan.count() == len(rows) and all(
        row.size and row.epoch in (0, 1) for row in order
    )


@pytest.mark.parametrize("rows", [[], [(1, "a", 0), (2, "b", None)]])
def test_training_order_is_empty_when_input_has_no_words(spark, rows):
    assert_rows(
        build_training_order(plan_mix(table(spark, rows, SIZED_DOCUMENT_SCHEMA))), []
    )
