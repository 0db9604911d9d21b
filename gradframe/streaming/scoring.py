"""Streaming inference with saved models. Results are appended via Spark's exactly-once file sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gradframe.functions.text import ascii_fold
from gradframe.models.images import classify_digits
from gradframe.models.names import NameClassifier
from gradframe.models.network import Model
from gradframe.runtime import repartition_by_key
from gradframe.sources.pixel_csv import DIGITS, LINE_KEY, parse_pixel_lines
from gradframe.streaming.feeds import read_feed, start, deduplicate_within_batches

LINE_SCHEMA = (
    "file_name string, line_no bigint, predicted bigint, probability double, line string, "
    "status string"
)
PREDICTION_SCHEMA = "request_id bigint, category string, probability double"


def start_digit_labels(
    spark: SparkSession,
    feed: str,
    output: str,
    model: Model,
    keep_running: bool = False,
) -> StreamingQuery:
    """Classify a feed of pixel lines, keeping invalid lines with their text and rejection reason."""
    parsed = parse_pixel_lines(
        repartition_by_key(read_feed(spark, feed, "digit_lines"), LINE_KEY)
    )
    is_valid = F.col("status") == "ok"
    # Score invalid lines as blank images so that the feed is read and parsed only once.
    pixels = F.coalesce("pixels", F.array_repeat(F.lit(0), DIGITS.n_pixels)).alias(
        "pixels"
    )
    images = parsed.select(
        *LINE_KEY, F.when(~is_valid, F.col("line")).alias("line"), "status", pixels
    )
    prediction_columns = {
        name: F.when(is_valid, F.col(name)) for name in ("predicted", "probability")
    }
    results = classify_digits(images, model).withColumns(prediction_columns)
    writer = results.writeStream.format("parquet").option("path", f"{output}/lines")
    return start(spark, writer, output, keep_running)


def read_digit_labels(spark: SparkSession, output: str) -> DataFrame:
    """Read ``file_name``, ``line_no``, ``predicted`` and ``probability`` for each scored image."""
    lines = spark.read.schema(LINE_SCHEMA).parquet(f"{output}/lines")
    return lines.filter(F.col("status") == "ok").drop("line", "status")


def read_rejected_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read ``file_name``, ``line_no``, ``line`` and ``status`` for each rejected line."""
    lines = spark.read.schema(LINE_SCHEMA).parquet(f"{output}/lines")
    return lines.filter(F.col("status") != "ok").drop("predicted", "probability")


def start_name_answers(
    spark: SparkSession,
    feed: str,
    output: str,
    classifier: NameClassifier,
    keep_running: bool = False,
) -> StreamingQuery:
    """Classify each request with a non-null name exactly once, even if it is duplicated or late."""
    requests = read_feed(spark, feed, "name_requests").filter(F.isnotnull("name"))
    batch_deduplicated = deduplicate_within_batches(
        requests.select("request_id", "name"), "request_id"
    )
    deduplicated = batch_deduplicated.dropDuplicates(["request_id"])
    predictions = classifier.classify(
        deduplicated.withColumn("name", ascii_fold("name"))
    ).select("request_id", F.col("predicted").alias("category"), "probability")
    writer = predictions.writeStream.format("parquet").option(
        "path", f"{output}/answers"
    )
    return start(spark, writer, output, keep_running)


def read_name_predictions(spark: SparkSession, output: str) -> DataFrame:
    """Read the predictions. Category and probability are null if the ASCII-folded name is empty."""
    return spark.read.schema(PREDICTION_SCHEMA).parquet(f"{output}/answers")
