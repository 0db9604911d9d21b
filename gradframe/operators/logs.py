"""Reports on training logs, which have one row per ``(run_id, step)``. Steps start at 1."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradframe.functions.arrays import finite_or_null, is_finite
from gradframe.functions.text import minutes_and_seconds

BLOCK_STEPS = 500
REPORT_EVERY = 50


def get_latest_entries(log: DataFrame) -> DataFrame:
    """Deduplicate a raw log, keeping the row with the highest ``entry_id`` per run and step."""
    value_cols = log.drop("run_id", "step", "entry_id").columns
    return log.groupBy("run_id", "step").agg(
        *(F.max_by(name, "entry_id").alias(name) for name in value_cols)
    )


def epoch_loss(log: DataFrame) -> DataFrame:
    """Summarise each epoch: step count, steps with no finite loss, total and last finite loss."""
    has_finite_loss = is_finite("loss")
    return log.groupBy("run_id", "epoch").agg(
        F.count("*").alias("n_steps"),
        F.count_if(~has_finite_loss).alias("n_bad"),
        F.sum(finite_or_null("loss")).alias("total_loss"),
        F.max_by("loss", F.when(has_finite_loss, F.col("step"))).alias("last_loss"),
    )


def with_blocks(log: DataFrame, every: int) -> DataFrame:
    """Add a zero-based ``block`` index with ``every`` steps per block, dropping steps below 1."""
    return log.filter(F.col("step") >= 1).withColumn(
        "block", F.expr(f"(step - 1) div {every}")
    )


def last_step(every: int) -> Column:
    """Return the last step number of a ``block``."""
    return ((F.col("block") + 1) * every).alias("last_step")


def loss_curve(log: DataFrame, every: int = BLOCK_STEPS) -> DataFrame:
    """Return the mean loss of each block in which all ``every`` steps have a finite loss."""
    loss = finite_or_null("loss")
    return (
        with_blocks(log, every)
        .groupBy("run_id", "block")
        .agg(F.count(loss).alias("n"), F.avg(loss).alias("mean_loss"))
        .filter(F.col("n") == every)
        .select("run_id", "block", last_step(every), "mean_loss")
    )


def training_report(log: DataFrame, every: int = REPORT_EVERY) -> DataFrame:
    """Report progress, elapsed time and loss at each step that is a multiple of ``every``.

    Includes a ``correct`` flag if the log contains predictions.
    """
    # Decimal arithmetic is exact for any step; subtracting the remainder also floors negatives.
    scaled_step = "cast(step as decimal(22, 0)) * 100"
    percent = F.expr(
        f"({scaled_step} - pmod({scaled_step}, total_steps)) div total_steps"
    )
    columns = [
        F.when(F.col("total_steps") > 0, percent).alias("percent_done"),
        minutes_and_seconds("elapsed_s").alias("elapsed"),
        finite_or_null("loss").alias("loss"),
    ]
    if "prediction" in log.columns:
        columns.append((F.col("prediction") == F.col("label")).alias("correct"))
    return log.filter(F.col("step") % every == 0).select("run_id", "step", *columns)
