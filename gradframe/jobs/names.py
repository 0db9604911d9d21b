"""Name classification and generation jobs, trained on lines from per-language name files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradframe.functions.text import GENERATOR_ALPHABET, ascii_fold, char_ids, next_ids
from gradframe.models.names import (
    CLASSIFIER_SCHEDULE,
    GENERATOR_SCHEDULE,
    NameClassifier,
    NameGenerator,
)
from gradframe.models.parameters import save_parameters
from gradframe.operators.joins import lookup
from gradframe.operators.labels import build_category_index
from gradframe.operators.logs import loss_curve, training_report
from gradframe.operators.metrics import confusion_matrix, top_labels
from gradframe.operators.sampling import balanced_sample
from gradframe.runtime import pin, repartition_by_key
from gradframe.sources.labeled_lines import NAME_KEY, names
from gradframe.sources.tables import write_table
from gradframe.training.schedule import Schedule

TRAINING_SAMPLES = 100_000
CONFUSION_SAMPLES = 10_000
LOSS_CURVE_INTERVAL = 25


def _write_training_outputs(
    model: NameClassifier | NameGenerator, log: DataFrame, output: str
) -> None:
    save_parameters(model.parameters(log.sparkSession), f"{output}/model")
    write_table(training_report(log, LOSS_CURVE_INTERVAL), f"{output}/progress")
    write_table(loss_curve(log, LOSS_CURVE_INTERVAL), f"{output}/loss_curve")


def with_next_characters(names_df: DataFrame) -> DataFrame:
    """Add ``input_ids`` and next-character ``target_ids`` for each ``name``."""
    inputs = names_df.withColumn("input_ids", char_ids("name", GENERATOR_ALPHABET))
    return inputs.withColumn("target_ids", next_ids("input_ids"))


def sample_generator_examples(
    lines: DataFrame, n: int = TRAINING_SAMPLES, seed: int = 0
) -> DataFrame:
    """Sample ``n`` category-balanced examples, each with a one-hot category, inputs and targets."""
    train_names = names(lines, GENERATOR_ALPHABET)
    index = build_category_index(train_names, "category").select("category", "one_hot")
    samples = balanced_sample(train_names, NAME_KEY, "category", n, seed)
    examples = lookup(samples, index, ["category"], ["draw_no"])
    return with_next_characters(
        examples.select(
            "draw_no", "category", "name", F.col("one_hot").alias("category_one_hot")
        )
    )


def classify_names(
    lines: DataFrame,
    requests: DataFrame,
    output: str,
    schedule: Schedule = CLASSIFIER_SCHEDULE,
) -> DataFrame:
    """Train a classifier and predict the top three languages for each training or requested name.

    Writes the ``model``, training ``progress``, the ``loss_curve``, the ``confusion`` matrix for a
    category-balanced sample and the ``predictions``.
    """
    train_names = pin(names(lines))
    classifier, log = NameClassifier.fit(train_names, NAME_KEY, schedule)
    _write_training_outputs(classifier, log, output)

    requested_names = requests.select(ascii_fold("name").alias("name")).filter(
        F.col("name") != ""
    )
    ranked = rank_names(
        train_names.select("name").union(requested_names), classifier, output
    )

    samples = balanced_sample(
        train_names, NAME_KEY, "category", CONFUSION_SAMPLES, schedule.seed
    )
    actuals = F.broadcast(samples.select(F.col("category").alias("actual"), "name"))
    eval_df = (
        ranked.filter("rank = 1")
        .withColumnRenamed("category", "predicted")
        .join(actuals, "name")
    )
    write_table(confusion_matrix(eval_df, classifier.categories), f"{output}/confusion")
    return ranked


def rank_names(
    names_df: DataFrame, classifier: NameClassifier, output: str
) -> DataFrame:
    """Write the top three languages for each distinct ``name`` to ``predictions``."""
    scored = classifier.score(
        repartition_by_key(names_df.select("name").distinct(), ["name"])
    )
    ranked = top_labels(scored, classifier.categories)
    return write_table(
        ranked.select("name", "rank", "category", "log_prob"), f"{output}/predictions"
    )


def build_name_prompts(generator: NameGenerator, requests: DataFrame) -> DataFrame:
    """Build start-letter prompts for each distinct request; invalid prompts get a ``reason``."""
    generation_requests = requests.filter(F.isnotnull("start_letters"))
    return generator.prompts(
        generation_requests.select("request_id", "category", "start_letters").distinct()
    )


def generate_names(
    lines: DataFrame,
    requests: DataFrame,
    output: str,
    schedule: Schedule = GENERATOR_SCHEDULE,
) -> DataFrame:
    """Train a language-conditioned generator and generate one name per requested start letter.

    Writes the ``model``, training ``progress``, the per-character ``loss_curve``, the ``rejected``
    prompts with their reason and the generated ``names``.
    """
    generator, log = NameGenerator.fit(
        pin(names(lines, GENERATOR_ALPHABET)), NAME_KEY, schedule
    )
    _write_training_outputs(generator, log, output)
    prompts = build_name_prompts(generator, requests)
    write_table(prompts.filter(F.isnotnull("reason")), f"{output}/rejected")
    generated = generator.write(prompts).select("request_id", "pos", "category", "name")
    return write_table(generated, f"{output}/names")
