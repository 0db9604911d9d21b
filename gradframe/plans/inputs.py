"""Shared input views over the standard tables, with their SQL equivalents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradframe.functions.text import NAME_ALPHABET
from gradframe.operators.vocabulary import with_tokens
from gradframe.runtime import ensure_parallelism
from gradframe.sources.band_json import get_valid_scenes
from gradframe.sources.labeled_lines import names, split_files
from gradframe.sources.pixel_csv import get_valid_images
from gradframe.sources.tables import read_table


def parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of saved model parameters."""
    return read_table(spark, data_dir, "model_weights")


def read_tokenized(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read and tokenize a text table, replacing ``text`` with ``tokens``."""
    return with_tokens(ensure_parallelism(read_table(spark, data_dir, table)))


WORDS_SQL = r"regexp_extract_all(text, '[^ \t-\r]+')"


def load_name_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the name files as one row per line."""
    return ensure_parallelism(split_files(read_table(spark, data_dir, "name_files")))


def load_names(
    spark: SparkSession, data_dir: str, alphabet: str = NAME_ALPHABET
) -> DataFrame:
    """Load the names from the name files, ASCII-folded to ``alphabet``."""
    return names(load_name_lines(spark, data_dir), alphabet)


NAME_LINES_SQL = r"""
SELECT path, (generate_subscripts(lines, 1) - 1)::INT AS line_no,
       regexp_extract(path, '([^/.]*)[^/]*$', 1) AS category, unnest(lines) AS line
FROM (SELECT path,
             regexp_split_to_array(
                 regexp_replace(content, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$',
                                '', 'g'),
                 '\r\n|\n|\r') AS lines
      FROM name_files)
"""
FOLDED_LINE_SQL = "regexp_replace(strip_accents(line), '[^a-zA-Z .,;'']', '', 'g')"
HYPHEN_FOLDED_LINE_SQL = (
    "regexp_replace(strip_accents(line), '[^a-zA-Z .,;''-]', '', 'g')"
)
NAMES_SQL = (
    f"SELECT *, {FOLDED_LINE_SQL} AS name FROM ({NAME_LINES_SQL}) WHERE name <> ''"
)
GENERATOR_NAMES_SQL = f"SELECT *, {HYPHEN_FOLDED_LINE_SQL} AS name FROM ({NAME_LINES_SQL}) WHERE name <> ''"


def digit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw lines of the pixel CSV files."""
    return ensure_parallelism(read_table(spark, data_dir, "digit_lines"))


def load_digit_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid digit images from the pixel CSV files."""
    return get_valid_images(digit_lines(spark, data_dir)).drop("split")


PIXEL_LINES_SQL = """
SELECT file_name, line_no, split,
       row_number() OVER (PARTITION BY split ORDER BY file_name, line_no) AS image_id,
       CASE WHEN len(fields) <> 784 + (split = 'train')::INT THEN 'bad_width'
            WHEN regexp_full_match(line, '[0-9]+(,[0-9]+)*') AND list_count(fields) = len(fields)
                 AND list_max(fields) <= 255 AND (split <> 'train' OR fields[1] <= 9) THEN 'ok'
            ELSE 'bad_value' END AS status,
       CASE WHEN status = 'ok' AND split = 'train' THEN fields[1]::BIGINT END AS label,
       CASE WHEN status = 'ok' THEN fields[-784:] END AS pixels
FROM (SELECT *, [try_cast(field AS INT) FOR field IN string_split(line, ',')] AS fields
      FROM digit_lines WHERE line_no > 0 AND line <> '')
"""


def radar_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid radar scenes."""
    return get_valid_scenes(read_table(spark, data_dir, "radar_scenes"))


def all_finite_sql(column: str, length: int | str | None = None) -> str:
    """Build a SQL predicate for a non-empty, all-finite array, optionally of a given length."""
    length_check = (
        f"len({column}) > 0" if length is None else f"len({column}) = {length}"
    )
    return f"coalesce({length_check} AND len([v FOR v IN {column} IF isfinite(v)]) = len({column}), false)"


VALID_SCENES_SQL = f"""
SELECT DISTINCT ON (id) * FROM radar_scenes
WHERE {all_finite_sql("band_1", 5625)} AND {all_finite_sql("band_2", 5625)}
"""


def load_distinct_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the class scores, deduplicated by ``score_id`` and ``task``."""
    return read_table(spark, data_dir, "class_scores").dropDuplicates(
        ["score_id", "task"]
    )


DISTINCT_SCORES_SQL = f"""
SELECT *, {all_finite_sql("scores")} AS usable,
       CASE WHEN usable THEN list_position(scores, top)::BIGINT - 1 END AS predicted,
       CASE WHEN usable
            THEN [z - top - ln(list_sum([exp(s - top) FOR s IN scores])) FOR z IN scores]
       END AS log_probs
FROM (SELECT DISTINCT ON (score_id) *, list_max(scores) AS top FROM class_scores)
"""
