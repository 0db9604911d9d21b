"""Read the standard Parquet input tables with explicit schemas, and write job outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gradframe.sources.files import literal_path
from gradframe.sources.folders import replacing

SCHEMAS = {
    "class_scores": "score_id bigint, run_id bigint, task string, scored_at timestamp, "
    "label bigint, scores array<double>",
    "digit_lines": "file_name string, line_no bigint, split string, line string",
    "documents": "doc_id bigint, text string, lang string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "idx_files": "file_name string, shard_id bigint, kind string, content binary",
    "labelled_sentences": "doc_id bigint, split string, text string, label string",
    "lineitem": "l_orderkey bigint, l_linenumber int, l_returnflag string, l_quantity double, "
    "l_extendedprice double, l_discount double, l_tax double",
    "model_weights": "model string, layer string, row_no int, row_name string, "
    "weights array<float>, bias float",
    "name_files": "path string, content string",
    "name_requests": "request_id bigint, sent_at timestamp, name string, category string, "
    "start_letters string",
    "passages": "doc_id bigint, text string",
    "radar_scenes": "id string, split string, band_1 array<double>, band_2 array<double>, "
    "inc_angle string, is_iceberg bigint",
    "sequence_steps": "reading_id bigint, seq_id bigint, step bigint, arrived_at timestamp, "
    "x array<double>, target double",
    "tagged_sentences": "sentence_id bigint, tokens array<string>, tags array<string>",
    "training_log": "entry_id bigint, run_id bigint, epoch int, step bigint, total_steps bigint, "
    "loss double, elapsed_s double, label bigint, prediction bigint, logged_at timestamp",
}


def read_with_schema(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet data at ``path`` with the schema of a standard table."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the standard table at ``<data_dir>/<table>.parquet``."""
    return read_with_schema(spark, f"{data_dir}/{table}.parquet", table)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet, replacing any existing output, and read it back."""
    with replacing(df.sparkSession, path) as target:
        df.write.parquet(target, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))
