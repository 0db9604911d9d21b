"""Read records as raw text from JSON array files and JSON Lines files.

Spark's JSON reader processes a whole array in one task. Its text reader can split any file, here
on every opening brace. If a file contains only flat records, which an initial scan checks, each
fragment is one record and no shuffle is needed. Other files are reassembled from their fragments,
using cumulative quote and brace counts for arrays and line endings for JSON Lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradframe.functions.text import LINE_END
from gradframe.operators.joins import lookup
from gradframe.operators.numbering import (
    ROW_ID_COLUMN,
    with_row_ids,
    with_exclusive_cumsum,
)
from gradframe.runtime import no_broadcast, pin
from gradframe.sources.contents import concat_in_order
from gradframe.sources.files import Paths, file_path, read_fragments

EMPTY_RECORD_PATTERN = r"\A[\s,\[\]]*+\z"
FLAT_RECORD_PATTERN = r'(?s)\A(?:[^"}]++|"(?:[^"\\]++|\\.)*+")*+\}[\s,\]]*+\z'
NON_STRUCTURAL_PATTERN = r'(?s)\\.?|[^"{}\\]+'
QUOTED_STRING_PATTERN = r'"[^"]*("|\z)'


def _count_char(text: Column, character: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(character)))


def _up_to_last_brace(text: Column) -> Column:
    size = F.octet_length(text) - F.octet_length(F.substring_index(text, "}", -1))
    return F.substring(text.cast("binary"), F.lit(1), size).cast("string")


def _with_running_total(df: DataFrame, value: Column, output_col: str) -> DataFrame:
    return pin(
        with_exclusive_cumsum(df, value, output_col, ["path"], "block", ROW_ID_COLUMN)
    )


def _restore_braces(fragments: DataFrame) -> DataFrame:
    """Prepend ``{`` to all but each file's first fragment, and add the file's ``is_array`` flag."""
    first_fragment = F.min(
        F.struct(
            "block", ROW_ID_COLUMN, F.col("text").rlike(r"\A\s*\[").alias("is_array")
        )
    )
    files = pin(fragments.groupBy("path").agg(first_fragment.alias("first")))
    is_first = F.col(ROW_ID_COLUMN) == F.col("first")[ROW_ID_COLUMN]
    text = F.col("text")
    return lookup(fragments, files, ["path"], [ROW_ID_COLUMN]).select(
        *("path", "block", ROW_ID_COLUMN, "first.is_array"),
        F.when(is_first, text).otherwise(F.concat(F.lit("{"), text)).alias("text"),
    )


def _assign_record_groups(fragments: DataFrame) -> DataFrame:
    """Map each row ID to a ``group``: one array element or complete lines. No text is shuffled."""
    structural_chars = F.col("marks")
    is_array = F.col("is_array")
    ends_line = F.right(F.rtrim("text", F.lit(" \t")), F.lit(1)).isin("\n", "\r")
    summary_cols = {
        "marks": F.regexp_replace("text", NON_STRUCTURAL_PATTERN, ""),
        "ends_line": ends_line,
    }
    df = pin(fragments.withColumns(summary_cols).drop("text"))
    df = _with_running_total(df, _count_char(structural_chars, '"'), "quotes")

    in_string = F.col("quotes") % 2 == 1
    braces = F.regexp_replace(
        F.concat(F.when(in_string, '"').otherwise(""), structural_chars),
        QUOTED_STRING_PATTERN,
        "",
    )
    depth_delta = _count_char(braces, "{") - _count_char(braces, "}")
    starts_record = (is_array & ~in_string & (F.col("depth") <= 0)).cast("int")
    df = _with_running_total(df, depth_delta, "depth")
    df = _with_running_total(
        df, starts_record + (~is_array & F.col("ends_line")).cast("int"), "group"
    )
    df = df.withColumn("group", F.col("group") + starts_record)

    # Keep only the first fragment of an unterminated record, or it would span the rest of the file.
    truncated_group = F.when(
        F.bool_and(is_array) & (F.sum(depth_delta) > 0), F.max("group")
    ).alias("cut_off")
    df = lookup(
        df, pin(df.groupBy("path").agg(truncated_group)), ["path"], [ROW_ID_COLUMN]
    )
    is_truncated = F.col("group").eqNullSafe(F.col("cut_off")).alias("is_cut_off")
    return df.filter(~is_truncated | (starts_record == 1)).select(
        ROW_ID_COLUMN, "group", is_truncated
    )


def _reassemble_records(fragments: DataFrame) -> DataFrame:
    fragments = _restore_braces(with_row_ids(fragments))
    text = F.col("text")
    grouped = (
        fragments.join(no_broadcast(_assign_record_groups(fragments)), ROW_ID_COLUMN)
        .withColumn("text", F.when(F.col("is_cut_off"), "{").otherwise(text))
        .groupBy("path", "is_array", "group")
        .agg(concat_in_order("text", "block", ROW_ID_COLUMN))
    )
    element = F.when(text == "{", text).when(
        text.startswith("{"), _up_to_last_brace(text)
    )
    records = F.when(F.col("is_array"), F.array(element)).otherwise(
        F.split(text, LINE_END)
    )
    exploded = grouped.select("path", F.explode(records).alias("record"))
    return exploded.filter(F.col("record").rlike(r"\S"))


def read_json_records(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read JSON files as rows of ``path`` and raw ``record`` text.

    A file is treated as an array if its first non-whitespace character is ``[``. Truncated records
    are passed through so that the parser can flag them as malformed.
    """
    text = F.col("text")
    fragments = read_fragments(spark, paths, b"{").select(
        file_path("uri").alias("path"),
        "block",
        F.col("data").cast("string").alias("text"),
    )
    is_blank = text.rlike(EMPTY_RECORD_PATTERN)
    is_record = text.rlike(FLAT_RECORD_PATTERN)
    is_flat = (F.count_if(~is_record) == 1) & F.bool_or(
        F.when(~text.contains("}"), is_blank)
    )
    files = fragments.groupBy("path").agg(
        F.coalesce(is_flat, F.lit(False)).alias("is_flat")
    )
    non_flat_files = pin(files.filter("NOT is_flat"))

    def extract_flat_records(flat_fragments: DataFrame) -> DataFrame:
        record = _up_to_last_brace(F.concat(F.lit("{"), text))
        return flat_fragments.filter(text.contains("}")).select(
            "path", record.alias("record")
        )

    if non_flat_files.isEmpty():
        return extract_flat_records(fragments)
    flagged = lookup(fragments, non_flat_files, ["path"], ["block"])
    reassembled = _reassemble_records(flagged.filter("NOT is_flat").drop("is_flat"))
    return extract_flat_records(flagged.filter("is_flat IS NULL")).union(reassembled)
