"""Write predictions as two-column CSV sorted by ID, replacing any existing output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradframe.sources.files import literal_path
from gradframe.sources.folders import replacing

LABEL_HEADER = ("ImageId", "Label")
PROBABILITY_HEADER = ("id", "is_iceberg")

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _write_sorted_csv(
    df: DataFrame, header: tuple[str, str], path: str, single_file: bool
) -> DataFrame:
    output_df = df.toDF(*header)
    if single_file:
        sorted_df = output_df.repartition(1).sortWithinPartitions(header[0])
    else:
        sorted_df = output_df.orderBy(header[0])
    with replacing(df.sparkSession, path) as target:
        sorted_df.write.options(**CSV_OPTIONS).csv(target)
    reader = df.sparkSession.read.schema(output_df.schema).options(**CSV_OPTIONS)
    return reader.csv(literal_path(path), mode="FAILFAST").toDF(*df.columns)


def write_label_csv(df: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Write ``image_id`` and ``label`` as ``ImageId,Label`` and read the output back.

    Part file names follow ID order. ``single_file`` sends all rows through one task.
    """
    return _write_sorted_csv(
        df.select("image_id", "label"), LABEL_HEADER, path, single_file
    )


def write_probability_csv(
    df: DataFrame, path: str, decimals: int | None = None, single_file: bool = False
) -> DataFrame:
    """Write ``id`` and ``is_iceberg``, rounded to ``decimals`` if set, and read the output back."""
    predictions = df.select(*PROBABILITY_HEADER)
    if decimals is not None:
        predictions = predictions.withColumn(
            "is_iceberg", F.bround("is_iceberg", decimals)
        )
    return _write_sorted_csv(predictions, PROBABILITY_HEADER, path, single_file)
