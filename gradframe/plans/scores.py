"""Queries over raw class scores: probabilities, rankings, metrics and prediction exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradframe.arrow import dataframe_from_rows
from gradframe.functions import scores as S
from gradframe.functions.arrays import all_finite
from gradframe.functions.tensors import apply_dropout, dropout_mask
from gradframe.jobs.exports import export_labels, export_probabilities
from gradframe.jobs.names import CONFUSION_SAMPLES
from gradframe.models.names import DROPOUT, NameClassifier
from gradframe.operators import labels, metrics
from gradframe.operators.metrics import TASK_CLASSES
from gradframe.operators.sampling import balanced_sample
from gradframe.plans.inputs import DISTINCT_SCORES_SQL, load_distinct_scores, parameters
from gradframe.runtime import new_scratch_path
from gradframe.sources.tables import read_table


def _filter_by_task(scores: DataFrame, task: str) -> DataFrame:
    return scores.filter(F.col("task") == task)


def _read_name_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = _filter_by_task(load_distinct_scores(spark, data_dir), "name")
    return scores.filter(all_finite("scores", TASK_CLASSES["name"])).select(
        "score_id", "scores"
    )


def class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted classes, probabilities and log-probabilities, or null for invalid scores."""
    valid_scores = F.when(all_finite("scores"), F.col("scores")).alias("scores")
    scores = load_distinct_scores(spark, data_dir).select("score_id", valid_scores)
    return scores.withColumn("log_probs", S.log_softmax("scores")).select(
        "score_id",
        S.argmax("scores").alias("predicted"),
        F.transform("log_probs", lambda log_prob: F.exp(log_prob)).alias("probs"),
        "log_probs",
    )


CLASS_PROBABILITIES_SQL = f"""
SELECT score_id, predicted, [exp(z) FOR z IN log_probs] AS probs, log_probs
FROM ({DISTINCT_SCORES_SQL})
"""


def topk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three languages and their log-probabilities for each name score vector."""
    categories = NameClassifier.load(parameters(spark, data_dir)).categories
    ranked = metrics.top_labels(_read_name_scores(spark, data_dir), categories)
    return ranked.select("score_id", "rank", "class_id", "category", "log_prob")


TOP_LANGUAGES_SQL = f"""
SELECT score_id, (row_number() OVER (PARTITION BY score_id ORDER BY z DESC, class_id))::INT AS rank,
       class_id, row_name AS category, log_prob
FROM (SELECT score_id, generate_subscripts(scores, 1) - 1 AS class_id, unnest(scores) AS z,
             unnest(log_probs) AS log_prob
      FROM ({DISTINCT_SCORES_SQL}) WHERE task = 'name' AND usable AND len(scores) = 18)
JOIN model_weights ON model = 'name_rnn' AND layer = 'out' AND row_no = class_id
QUALIFY rank <= 3
"""


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each name score vector's predicted class by joining to the category index."""
    output_layer = parameters(spark, data_dir).filter(
        "model = 'name_rnn' AND layer = 'out'"
    )
    index = output_layer.select("row_name", F.col("row_no").cast("bigint")).toDF(
        "category", "category_id"
    )
    predictions = _read_name_scores(spark, data_dir).select(
        "score_id", S.argmax("scores").alias("category_id")
    )
    decoded = labels.decode_labels(predictions, ["score_id"], "category", index)
    return decoded.select("score_id", "category_id", "category")


BEST_LANGUAGE_SQL = f"""
SELECT score_id, class_id AS category_id, category FROM ({TOP_LANGUAGES_SQL}) WHERE rank = 1
"""


def feature_dropout(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Apply 10% dropout to each valid score vector, rescaling the retained values."""
    valid_scores = load_distinct_scores(spark, data_dir).filter(all_finite("scores"))
    return valid_scores.withColumn(
        "kept", dropout_mask("scores", "score_id", DROPOUT, seed)
    ).select(
        "score_id",
        F.array_size("scores").alias("n_values"),
        "kept",
        apply_dropout("scores", "kept", DROPOUT).alias("dropped"),
    )


def run_accuracy_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and mean cross-entropy loss for each run."""
    return metrics.accuracy_and_loss(load_distinct_scores(spark, data_dir), ["run_id"])


EVALUATED_SCORES_SQL = f"""
SELECT *, CASE WHEN label BETWEEN 0 AND len(scores) - 1 THEN -log_probs[label + 1] END AS row_loss
FROM ({DISTINCT_SCORES_SQL})
"""
RUN_QUALITY_SQL = f"""
SELECT run_id, count(*) AS n_rows, count(row_loss) AS n_judged,
       count(*) FILTER (predicted = label) AS n_correct,
       n_correct / nullif(n_judged, 0) AS accuracy, avg(row_loss) AS loss
FROM ({EVALUATED_SCORES_SQL}) GROUP BY run_id
"""


def task_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each task's mean negative log-likelihood from log-probabilities."""
    valid_scores = load_distinct_scores(spark, data_dir).filter(all_finite("scores"))
    return metrics.nll_loss(
        valid_scores.withColumn("log_probs", S.log_softmax("scores")), ["task"]
    )


TASK_LOSS_SQL = f"""
SELECT task, count(row_loss) AS n_judged, avg(row_loss) AS loss
FROM ({EVALUATED_SCORES_SQL}) WHERE usable GROUP BY task
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each task's confusion matrix, with rates normalized by actual class."""
    predictions = metrics.judged_scores(
        read_table(spark, data_dir, "class_scores")
    ).distinct()
    classes = [
        (task, list(range(n_classes))) for task, n_classes in TASK_CLASSES.items()
    ]
    classes_df = dataframe_from_rows(
        spark, classes, "task string, classes array<bigint>"
    )
    return metrics.confusion_rates(
        metrics.confusion_counts(predictions, ["task"]), classes_df
    )


TASKS_SQL = (
    "SELECT * FROM (VALUES ('digit', 10), ('radar', 2), ('name', 18)) AS tasks(task, k)"
)
RUN_CONFUSION_SQL = f"""
SELECT run_id, task, label AS actual, predicted, count(*) AS n
FROM ({DISTINCT_SCORES_SQL}) JOIN ({TASKS_SQL}) USING (task)
WHERE usable AND len(scores) = k AND label BETWEEN 0 AND k - 1 GROUP BY ALL
"""
TASK_CONFUSION_SQL = f"""
SELECT *, n / nullif(sum(n) OVER (PARTITION BY task, actual), 0) AS rate
FROM (SELECT task, actual, predicted, coalesce(sum(n), 0)::BIGINT AS n
      FROM (SELECT task, cell // k AS actual, cell % k AS predicted
            FROM (SELECT *, unnest(range(k * k)) AS cell FROM ({TASKS_SQL})))
      LEFT JOIN ({RUN_CONFUSION_SQL}) USING (task, actual, predicted) GROUP BY ALL)
"""


def sampled_confusion(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Estimate the name task's confusion matrix from a class-balanced sample."""
    predictions = metrics.judged_scores(
        _filter_by_task(read_table(spark, data_dir, "class_scores"), "name")
    )
    samples = balanced_sample(
        predictions.distinct(), ["score_id"], "actual", CONFUSION_SAMPLES, seed
    )
    return metrics.confusion_matrix(samples, range(TASK_CLASSES["name"]))


def write_label_csv(
    spark: SparkSession, data_dir: str, single_file: bool = False
) -> DataFrame:
    """Write the predicted digit labels to CSV and return the exported rows."""
    scores = _filter_by_task(read_table(spark, data_dir, "class_scores"), "digit")
    return export_labels(
        scores, new_scratch_path(spark, "labels"), TASK_CLASSES["digit"], single_file
    )


DIGIT_LABELS_SQL = f"""
SELECT row_number() OVER (ORDER BY score_id) AS image_id,
       CASE WHEN len(scores) = 10 THEN predicted END AS label
FROM ({DISTINCT_SCORES_SQL}) WHERE task = 'digit'
"""


def write_probability_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the radar scores to CSV as iceberg probabilities and return the exported rows."""
    scores = _filter_by_task(read_table(spark, data_dir, "class_scores"), "radar")
    return export_probabilities(scores, new_scratch_path(spark, "probabilities"))


ICEBERG_PROBABILITIES_SQL = f"""
SELECT score_id AS id, exp(log_probs[2]) AS is_iceberg
FROM ({DISTINCT_SCORES_SQL}) WHERE task = 'radar' AND usable AND len(scores) = 2
"""
