"""Export prediction files from raw class scores (``score_id`` and ``scores`` columns)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradframe.functions import scores as S
from gradframe.functions.arrays import all_finite
from gradframe.operators.numbering import number_rows
from gradframe.sources.submissions import write_label_csv, write_probability_csv
from gradframe.sources.tables import write_table


def export_labels(
    scores: DataFrame, output: str, n_classes: int = 10, single_file: bool = False
) -> DataFrame:
    """Write each distinct row's top class to ``labels``, numbered from 1 in ``score_id`` order.

    Rows with invalid scores are still numbered but get an empty label.
    """
    label = F.when(all_finite("scores", n_classes), S.argmax("scores"))
    labels = scores.select("score_id", label.alias("label")).distinct()
    numbered = number_rows(labels, ["score_id"], "image_id", start=1)
    return write_label_csv(numbered, f"{output}/labels", single_file)


def export_probabilities(
    scores: DataFrame, output: str, decimals: int | None = None
) -> DataFrame:
    """Write class 1 ``probabilities`` for two-class scores, and invalid rows to ``rejected``."""
    is_valid = all_finite("scores", 2)
    rejected = (
        scores.filter(~is_valid)
        .select("score_id", "scores")
        .dropDuplicates(["score_id"])
    )
    write_table(rejected, f"{output}/rejected")
    probabilities = scores.filter(is_valid).select(
        F.col("score_id").alias("id"),
        S.class_probability("scores", F.lit(1)).alias("is_iceberg"),
    )
    return write_probability_csv(
        probabilities.distinct(), f"{output}/probabilities", decimals
    )
