"""Read and validate two-band radar scenes stored as JSON records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradframe.functions.arrays import all_finite
from gradframe.sources.files import Paths
from gradframe.sources.json_records import read_json_records

BANDS = ("band_1", "band_2")
BAND_SHAPE = (75, 75)
BAND_VALUES = 75 * 75

# The incidence angle is either a number or "na", so it is read as a string.
RECORD_SCHEMA = "id string, band_1 array<double>, band_2 array<double>, inc_angle string, is_iceberg bigint"


def read_band_json(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read scenes and their source ``path`` from JSON Lines or JSON array files.

    Both formats are split across tasks. A field of the wrong type becomes null and the rest of the
    record is preserved.
    """
    # A generator parses each record once, however many fields and filters use the result.
    fields = F.inline_outer(F.array(F.from_json("record", RECORD_SCHEMA)))
    records = read_json_records(spark, paths).select("path", fields)
    return records.withColumn("inc_angle", F.col("inc_angle").try_cast("double"))


def is_valid_scene() -> Column:
    """Check that a scene has an ID and both bands are complete images of finite values."""
    band_1_valid, band_2_valid = (all_finite(band, BAND_VALUES) for band in BANDS)
    return F.isnotnull("id") & band_1_valid & band_2_valid


def get_valid_scenes(scenes: DataFrame) -> DataFrame:
    """Return the valid scenes, deduplicated by ``id``."""
    return scenes.filter(is_valid_scene()).dropDuplicates(["id"])


def fault() -> Column:
    """Return the reason a scene fails validation, or null if it is valid."""
    band_1_size, band_2_size = (F.array_size(band) for band in BANDS)
    return (
        F.when(F.isnull("id"), "malformed_record")
        .when(band_1_size.isNull() | band_2_size.isNull(), "missing_band")
        .when(
            (band_1_size != BAND_VALUES) | (band_2_size != BAND_VALUES), "wrong_length"
        )
        .when(~is_valid_scene(), "not_finite")
    )


def validate_scenes(scenes: DataFrame) -> DataFrame:
    """Deduplicate scenes, adding a record count ``n`` and, for invalid scenes, a ``reason``."""
    first_values = (F.first(name).alias(name) for name in (*BANDS, "is_iceberg"))
    grouped = scenes.groupBy("id", "split", fault().alias("reason"))
    return grouped.agg(F.count("*").alias("n"), *first_values)


def get_invalid_scenes(validated: DataFrame) -> DataFrame:
    """Return ``id``, ``split``, ``reason`` and ``n`` for scenes failing :func:`validate_scenes`."""
    return validated.filter(F.isnotnull("reason")).select("id", "split", "reason", "n")
