"""Loss and progress reports built from the training log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradframe.operators import logs
from gradframe.sources.tables import read_table


def _read_deduplicated_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.get_latest_entries(read_table(spark, data_dir, "training_log"))


DEDUPLICATED_LOG_SQL = """
SELECT * REPLACE (CASE WHEN isfinite(loss) THEN loss END AS loss) FROM training_log
QUALIFY row_number() OVER (PARTITION BY run_id, step ORDER BY entry_id DESC) = 1
"""


def epoch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and last loss for each run and epoch."""
    return logs.epoch_loss(_read_deduplicated_log(spark, data_dir))


EPOCH_LOSS_SQL = f"""
SELECT run_id, epoch, count(*) AS n_steps, count(*) - count(loss) AS n_bad,
       sum(loss) AS total_loss, arg_max(loss, step) AS last_loss
FROM ({DEDUPLICATED_LOG_SQL}) GROUP BY ALL
"""


def loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each run's loss over complete 500-step blocks."""
    return logs.loss_curve(_read_deduplicated_log(spark, data_dir))


LOSS_CURVE_SQL = f"""
SELECT run_id, (step - 1) // 500 AS block, max(step) AS last_step, avg(loss) AS mean_loss
FROM ({DEDUPLICATED_LOG_SQL}) WHERE step >= 1 GROUP BY ALL HAVING count(loss) = 500
"""


def training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's progress, elapsed time, loss and prediction correctness every 50 steps."""
    return logs.training_report(_read_deduplicated_log(spark, data_dir))


PROGRESS_SQL = f"""
SELECT run_id, step,
       CASE WHEN total_steps > 0 THEN floor(100 * step / total_steps)::BIGINT END AS percent_done,
       seconds // 60 || 'm ' || seconds % 60 || 's' AS elapsed, loss, prediction = label AS correct
FROM (SELECT *, CASE WHEN elapsed_s >= 0 THEN try_cast(floor(elapsed_s) AS BIGINT) END AS seconds
      FROM ({DEDUPLICATED_LOG_SQL}))
WHERE step % 50 = 0
"""
