"""Name queries: cleaning, listing, sampling, encoding and inference with saved character models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradframe.functions import scores as S
from gradframe.functions import tensors, text
from gradframe.functions.text import NAME_ALPHABET, GENERATOR_ALPHABET
from gradframe.jobs.names import (
    TRAINING_SAMPLES,
    build_name_prompts,
    with_next_characters,
    sample_generator_examples,
)
from gradframe.models.names import N_SYMBOLS, NameClassifier, NameGenerator
from gradframe.operators import labels, rows, sampling
from gradframe.operators.metrics import confusion_matrix, top_labels
from gradframe.operators.numbering import number_rows
from gradframe.plans.inputs import (
    FOLDED_LINE_SQL,
    HYPHEN_FOLDED_LINE_SQL,
    NAMES_SQL,
    GENERATOR_NAMES_SQL,
    load_names,
    load_name_lines,
    parameters,
)
from gradframe.runtime import repartition_by_key, ensure_parallelism
from gradframe.sources.labeled_lines import NAME_KEY, names, split_files
from gradframe.sources.tables import read_table

NAME_ALPHABET_SQL = "'abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ .,;'''"
GENERATOR_ALPHABET_SQL = f"({NAME_ALPHABET_SQL} || '-')"


def _read_requested_names(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "name_requests").filter(F.isnotnull("name"))
    return requests.select("request_id", "name").distinct()


REQUESTED_NAMES_SQL = """
SELECT DISTINCT request_id, name AS line FROM name_requests WHERE name IS NOT NULL
"""


def ascii_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """ASCII-fold each requested name to the classifier and generator alphabets."""
    folded_columns = {
        "folded": text.ascii_fold("name", NAME_ALPHABET),
        "folded_hyphen": text.ascii_fold("name", GENERATOR_ALPHABET),
    }
    return _read_requested_names(spark, data_dir).withColumns(folded_columns)


FOLDED_NAMES_SQL = f"""
SELECT request_id, line AS name, {FOLDED_LINE_SQL} AS folded,
       {HYPHEN_FOLDED_LINE_SQL} AS folded_hyphen
FROM ({REQUESTED_NAMES_SQL})
"""


def one_hot_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each requested name as character IDs and a sequence of one-hot vectors."""
    encoded = _read_requested_names(spark, data_dir).select(
        "request_id", text.char_ids("name").alias("char_ids")
    )
    return encoded.withColumn(
        "one_hot", tensors.one_hot_sequence("char_ids", len(NAME_ALPHABET))
    )


NAME_INDICATORS_SQL = f"""
SELECT request_id,
       [(instr({NAME_ALPHABET_SQL}, c) - 1)::INT FOR c IN regexp_extract_all(line, '(?s).')]
           AS char_ids,
       [[(place = id)::INT FOR place IN range(57)] FOR id IN char_ids] AS one_hot
FROM ({REQUESTED_NAMES_SQL})
"""


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sorted category index with IDs, file and name counts, and one-hot vectors."""
    name_lines = F.filter(
        text.split_lines("content"), lambda line: text.ascii_fold(line) != ""
    )
    files = ensure_parallelism(read_table(spark, data_dir, "name_files")).select(
        text.label_from_path("path").alias("category"),
        F.zeroifnull(F.array_size(name_lines)).alias("n"),
    )
    count_aggs = F.count("*").alias("n_files"), F.sum("n").alias("n_names")
    index = labels.build_category_index(files, "category", *count_aggs)
    return index.select("category", "category_id", "n_files", "n_names", "one_hot")


CATEGORY_INDEX_SQL = f"""
SELECT * EXCLUDE (k), [(place = category_id)::INT FOR place IN range(k)] AS one_hot
FROM (SELECT category, row_number() OVER (ORDER BY category) - 1 AS category_id, n_files,
             coalesce(n_names, 0) AS n_names, count(*) OVER () AS k
      FROM (SELECT regexp_extract(path, '([^/.]*)[^/]*$', 1) AS category, count(*) AS n_files
            FROM name_files GROUP BY ALL)
      LEFT JOIN (SELECT category, count(*) AS n_names FROM ({NAMES_SQL}) GROUP BY ALL)
      USING (category))
"""


def group_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the names within each category across all its files, returning one row per name."""
    numbered = number_rows(load_names(spark, data_dir), NAME_KEY, by=["category"])
    return numbered.select("category", "position", "name")


NUMBERED_NAMES_SQL = f"""
SELECT category, row_number() OVER (PARTITION BY category ORDER BY path, line_no) - 1 AS position,
       name
FROM ({NAMES_SQL})
"""


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five names in each category as a preview."""
    preview = rows.head_rows(load_names(spark, data_dir), NAME_KEY, 5, by=["category"])
    return preview.select("category", "rank", *NAME_KEY, "name")


FIRST_NAMES_SQL = f"""
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY path, line_no))::INT AS rank,
       path, line_no, name
FROM ({NAMES_SQL}) QUALIFY rank <= 5
"""


def lookup_rows(
    spark: SparkSession, data_dir: str, category: str = "Old Tarskan"
) -> DataFrame:
    """Return all names in ``category``, filtering the files before splitting them into lines."""
    files = read_table(spark, data_dir, "name_files").filter(
        F.col("path").contains(category)
    )
    labelled = files.withColumn("category", text.label_from_path("path"))
    return names(split_files(rows.lookup_rows(labelled, "category", category))).drop(
        "category"
    )


ONE_CATEGORY_SQL = (
    f"SELECT path, line_no, name FROM ({NAMES_SQL}) WHERE category = 'Old Tarskan'"
)


def next_char_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each name's character IDs with next-character targets ending in the EOS token."""
    return with_next_characters(load_names(spark, data_dir, GENERATOR_ALPHABET)).drop(
        "name"
    )


NEXT_CHARACTERS_SQL = f"""
SELECT path, line_no, category,
       [(instr({GENERATOR_ALPHABET_SQL}, c) - 1)::INT FOR c IN string_split(name, '')] AS input_ids,
       list_append(input_ids[2:], 58) AS target_ids
FROM ({GENERATOR_NAMES_SQL})
"""


def writer_step_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-step generator inputs by concatenating category and character one-hot vectors."""
    names_df = load_names(spark, data_dir, GENERATOR_ALPHABET)
    categories = list(labels.count_rows_per_class(names_df, "category"))
    steps = names_df.select(
        *NAME_KEY,
        tensors.one_hot(S.class_id("category", categories), len(categories)).alias(
            "category"
        ),
        F.posexplode(text.char_ids("name", GENERATOR_ALPHABET)).alias("pos", "char_id"),
    )
    features = tensors.concat_features(
        "category", tensors.one_hot("char_id", N_SYMBOLS)
    )
    return steps.select(*NAME_KEY, "pos", features.alias("features"))


GENERATOR_STEP_FEATURES_SQL = f"""
WITH steps AS (SELECT path, line_no, category, unnest(input_ids) AS char_id,
                      (generate_subscripts(input_ids, 1) - 1)::INT AS pos
               FROM ({NEXT_CHARACTERS_SQL}))
SELECT path, line_no, pos,
       [(c = category)::INT FOR c IN categories] || [(i = char_id)::INT FOR i IN range(59)]
           AS features
FROM (SELECT *, (SELECT list(DISTINCT category ORDER BY category) FROM steps) AS categories
      FROM steps)
"""


def balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample training names with equal probability per language, regardless of class size."""
    samples = sampling.balanced_sample(
        load_names(spark, data_dir), NAME_KEY, "category", TRAINING_SAMPLES
    )
    return samples.select("draw_no", "category", *NAME_KEY, "name")


def generator_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample class-balanced generator examples: one-hot category, inputs and shifted targets."""
    return sample_generator_examples(load_name_lines(spark, data_dir))


def name_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved classifier's confusion matrix over all names in its known categories."""
    classifier = NameClassifier.load(parameters(spark, data_dir))
    names_df = load_names(spark, data_dir).filter(
        F.col("category").isin(*classifier.categories)
    )
    name_counts = names_df.groupBy(F.col("category").alias("actual"), "name").count()
    predictions = classifier.classify(
        repartition_by_key(name_counts, ["actual", "name"])
    )
    return confusion_matrix(predictions, classifier.categories, copies="count")


def name_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the top three languages for each requested name with the saved classifier."""
    classifier = NameClassifier.load(parameters(spark, data_dir))
    requests = repartition_by_key(
        _read_requested_names(spark, data_dir), ["request_id"]
    )
    scored = classifier.score(requests.withColumn("name", text.ascii_fold("name")))
    ranked = top_labels(scored, classifier.categories)
    return ranked.select("request_id", "rank", "category", "log_prob")


def name_sequence_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved generator's total and per-character loss for each name."""
    generator = NameGenerator.load(parameters(spark, data_dir))
    return generator.losses(load_names(spark, data_dir, GENERATOR_ALPHABET)).drop(
        "category"
    )


def generate_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the saved model's most likely name for each requested language and start letter."""
    generator = NameGenerator.load(parameters(spark, data_dir))
    prompts = build_name_prompts(
        generator, read_table(spark, data_dir, "name_requests")
    )
    return generator.write(prompts).select("request_id", "pos", "category", "name")


def generate_varied_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate five distinct names per requested language and start letter.

    If fewer are generated, the difference is reported in ``shortfall``.
    """
    generator = NameGenerator.load(parameters(spark, data_dir))
    return generator.write_varied(
        build_name_prompts(generator, read_table(spark, data_dir, "name_requests"))
    )
