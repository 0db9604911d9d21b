"""Tests for DataFrame operators: correctness and partition balance under key skew."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gradframe.operators import joins, labels, numbering, vocabulary
from gradframe.operators.logs import loss_curve
from gradframe.operators.rows import head_rows
from gradframe.operators.standardize import standardize_features
from gradframe.runtime import BROADCAST_BYTES_SETTING
from tests.support.frames import assert_rows, get_query_plan, settings, collect_tuples

SHUFFLE_JOIN_CONF = {
    BROADCAST_BYTES_SETTING: 1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half of the rows share one key and a few have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 101 > 0, F.col("id") % 500)
    return spark.range(0, 8000, 1, 5).withColumn("key", key)


def max_partition_fraction(df):
    sizes = Counter(
        partition for (partition,) in collect_tuples(df.select(F.spark_partition_id()))
    )
    return max(sizes.values()) / sizes.total()


def test_lookup_balances_partitions_when_too_large_to_broadcast(spark, skewed):
    lookup_df = spark.range(400).select(
        F.col("id").alias("key"), (F.col("id") * 10).alias("value")
    )
    with settings(spark, SHUFFLE_JOIN_CONF):
        joined_df = joins.lookup(skewed, lookup_df, ["key"], ["id"])
        assert "Broadcast" not in get_query_plan(joined_df)
        assert max_partition_fraction(joined_df) < 0.35
        assert_rows(
            joined_df.select("id", "value"),
            [
                (i, key * 10 if key in range(400) else None)
                for i, key in collect_tuples(skewed)
            ],
        )


def test_number_rows_splits_skewed_group_across_partitions(spark, skewed):
    key_counts, expected = Counter(), []
    for row_id, key in sorted(collect_tuples(skewed)):
        expected.append((row_id, key, key_counts[key]))
        key_counts[key] += 1
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        grouped_df = numbering.number_rows(skewed, ["id"], by=["key"])
        global_df = numbering.number_rows(skewed.select("id"), [F.desc("id")], start=1)
    assert_rows(grouped_df, expected)
    assert_rows(global_df, [(row_id, 8000 - row_id) for row_id in range(8000)])
    assert (
        max(max_partition_fraction(grouped_df), max_partition_fraction(global_df)) < 0.2
    )


def test_number_rows_handles_empty_input(spark):
    assert_rows(numbering.number_rows(spark.range(0), ["id"]), [])


def test_zip_by_position_rejects_mismatched_row_counts(spark):
    with pytest.raises(ValueError, match="3 rows with 4"):
        numbering.zip_by_position(
            spark.range(3), ["id"], spark.range(4).toDF("other"), ["other"]
        )


def test_count_rows_per_class_rejects_too_many_classes(spark):
    with pytest.raises(ValueError, match="more than"):
        labels.count_rows_per_class(spark.range(labels.MAX_CLASSES + 1), "id")


def test_encode_tokens_handles_unknown_tokens(spark, either_way):
    texts_df = spark.createDataFrame(
        [(1, ["b", "?", None, "b"]), (2, None)], "id int, tokens array<string>"
    )
    vocab_df = spark.createDataFrame(
        [("a", 0), ("b", 1)], "token string, token_id bigint"
    )
    assert_rows(
        vocabulary.encode_tokens(texts_df, ["id"], vocab_df, 7),
        [(1, [1, 7, 7, 1]), (2, [])],
    )
    with pytest.raises(PySparkException, match="unknown token"):
        vocabulary.encode_tokens(texts_df, ["id"], vocab_df, unknown=None).collect()


def test_each_group_receives_only_referenced_dictionary_entries(spark, monkeypatch):
    df = spark.range(2000).selectExpr("id", "array(0L, id, 0L) AS ids")
    lookup_df = spark.range(5000).toDF("token_id")
    monkeypatch.setattr(joins, "GROUP_BYTES", 10_000)
    with settings(spark, SHUFFLE_JOIN_CONF):
        result_df = joins.add_from_dictionary(
            df,
            ["id"],
            "ids",
            lookup_df,
            lambda entries: lambda rows: [[len(entries)] * len(rows)],
            "n int",
        )
        assert "Broadcast" not in get_query_plan(result_df)
        rows = collect_tuples(result_df)
    assert sorted(row[0] for row in rows) == list(range(2000))
    assert max(row[-1] for row in rows) < 100


def test_count_rows_per_class_includes_zero_counts(spark):
    df = spark.createDataFrame(
        [("b", 1), ("b", 0), ("a", 0), (None, 1)], "label string, x int"
    )
    class_counts = labels.count_rows_per_class(df, "label", F.col("x") > 0)
    assert list(class_counts.items()) == [("a", 0), ("b", 1)]


def test_embedding_lookup_returns_zeros_for_missing_ids(spark, either_way):
    ids_df = spark.createDataFrame(
        [(1, [3, -1, 2, 9, 3]), (2, [-1]), (3, [])], "id int, ids array<bigint>"
    )
    vectors_df = spark.createDataFrame(
        [(3, [1.0, 2.0])], "token_id bigint, vector array<double>"
    )
    result_df = vocabulary.embedding_lookup(
        ids_df, ["id"], "ids", vectors_df, width=2
    ).drop("ids")
    assert_rows(result_df, [(1, [1, 2, 0, 0, 0, 0, 0, 0, 1, 2]), (2, [0, 0]), (3, [])])


def test_standardize_features_uses_population_variance(spark, either_way):
    rows = [(1, 0, [1.0, 5.0]), (2, 0, [3.0, 5.0]), (3, 1, [9.0, 9.0])]
    df = spark.createDataFrame(rows, "id int, batch_id int, x array<double>")
    z_score = (1 + 1e-5) ** -0.5
    assert_rows(
        standardize_features(df, ["id"], "x", 2, by=["batch_id"]).select(
            "id", "scaled"
        ),
        [(1, [-z_score, 0.0]), (2, [z_score, 0.0]), (3, [0.0, 0.0])],
    )


def test_head_rows_without_grouping(skewed):
    assert_rows(head_rows(skewed.select("id"), ["id"], 2), [(0, 1), (1, 2)])


def test_loss_curve_drops_incomplete_window(spark):
    rows = [(1, step, float(step)) for step in range(1, 6)]
    log_df = spark.createDataFrame(rows, "run_id bigint, step bigint, loss double")
    assert_rows(loss_curve(log_df, every=2), [(1, 0, 2, 1.5), (1, 1, 4, 3.5)])
