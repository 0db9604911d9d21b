"""Token tagging jobs on sentences with ``sentence_id``, ``tokens`` and, if known, ``tags``."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradframe.functions import scores as S
from gradframe.models.parameters import save_parameters
from gradframe.models.tagger import SCHEDULE, Tagger, sentence_status, tag_ids
from gradframe.operators.vocabulary import encode_tokens, vocab_first_seen
from gradframe.sources.tables import write_table
from gradframe.training.schedule import GradientDescent, Schedule

KEY = ("sentence_id",)

FINE_TUNING_SCHEDULE = Schedule(GradientDescent(0.1), epochs=5)


def _build_vocabulary(sentences: DataFrame) -> DataFrame:
    valid_sentences = sentences.filter(sentence_status() == "ok")
    return vocab_first_seen(valid_sentences, KEY).select("token", "token_id")


def encode_sentences(sentences: DataFrame) -> DataFrame:
    """Return each sentence's ``status``, with aligned token and tag ids if it is ``ok``."""
    is_valid = F.col("status") == "ok"
    validated = sentences.withColumn("status", sentence_status()).select(
        *KEY,
        "status",
        F.when(is_valid, F.col("tokens")).alias("tokens"),
        F.when(is_valid, tag_ids()).alias("tag_ids"),
    )
    return encode_tokens(
        validated, KEY, _build_vocabulary(sentences), unknown=None
    ).select(
        *KEY,
        "status",
        F.when(is_valid, F.col("token_ids")).alias("token_ids"),
        "tag_ids",
    )


def train_tagger(
    sentences: DataFrame, output_dir: str, schedule: Schedule = SCHEDULE
) -> DataFrame:
    """Train on the valid tagged sentences, then tag every sentence that has valid tokens.

    Writes ``rejected`` (invalid sentences with a reason), ``vocabulary``, ``training_log``,
    ``model``, and per-token tag scores in ``before_training`` and ``after_training``.
    """
    status = sentence_status()
    rejected = sentences.withColumn("reason", status).filter(
        ~F.col("reason").isin("ok", "untagged")
    )
    write_table(rejected, f"{output_dir}/rejected")
    vocabulary = write_table(_build_vocabulary(sentences), f"{output_dir}/vocabulary")

    def write_predictions(tagger: Tagger, table_name: str) -> DataFrame:
        actual_tags = F.when(status == "ok", F.col("tags")).otherwise(F.array())
        tagged = tagger.tag(sentences.filter(status != "bad_tokens"), KEY, actual_tags)
        score_cols = [
            F.col("tag").alias("predicted"),
            S.log_softmax("scores").alias("log_probs"),
        ]
        return write_table(
            tagged.select(*KEY, "pos", "token", "actual", *score_cols),
            f"{output_dir}/{table_name}",
        )

    untrained = Tagger.untrained(vocabulary, seed=schedule.seed)
    write_predictions(untrained, "before_training")
    with untrained.trainer(sentences, KEY, schedule) as trainer:
        trainer.advance()
        write_table(trainer.log(), f"{output_dir}/training_log")
        trained = replace(untrained, model=trainer.model)
    save_parameters(trained.parameters(sentences.sparkSession), f"{output_dir}/model")
    return write_predictions(trained, "after_training").drop("log_probs")


def fine_tune_tagger(
    sentences: DataFrame,
    parameters: DataFrame,
    output_dir: str,
    model_name: str = "tagger",
    schedule: Schedule = FINE_TUNING_SCHEDULE,
) -> DataFrame:
    """Fine-tune a saved tagger with full-batch updates and write it to ``model``.

    Returns the loss for each update count.
    """
    pretrained = Tagger.load(parameters, model_name)
    with pretrained.trainer(sentences, KEY, schedule) as trainer:
        trainer.advance()
        tuned = replace(pretrained, model=trainer.model)
        save_parameters(
            tuned.parameters(sentences.sparkSession, model_name), f"{output_dir}/model"
        )
        return trainer.loss_by_update()
