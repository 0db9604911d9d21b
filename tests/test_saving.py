"""Tests that a save/load round trip preserves model outputs to single precision."""

import numpy as np
import pytest
from gradframe.models.images import fit_digit_classifier, load_image_model
from gradframe.models.names import NameClassifier, NameGenerator
from gradframe.models.parameters import (
    load_parameters,
    parameter_table,
    save_parameters,
)
from gradframe.models.tagger import Tagger
from gradframe.operators.vocabulary import vocab_distinct
from gradframe.plans.inputs import load_digit_images, parameters
from gradframe.sources.pixel_csv import LINE_KEY
from gradframe.training.schedule import Adam, Schedule
from tests.support.frames import collect_tuples

SINGLE_STEP_SCHEDULE = Schedule(Adam(0.01))
KEY_COLUMNS = ["id"]


@pytest.fixture
def texts(spark):
    rows = [(1, list("abcab"), "X"), (2, list("cdd"), "Y")]
    return spark.createDataFrame(rows, "id bigint, tokens array<string>, label string")


@pytest.fixture
def reloaded(spark, tmp_path):
    def round_trip(params_df):
        save_parameters(params_df, str(tmp_path))
        return load_parameters(spark, str(tmp_path))

    return round_trip


def assert_column_close(left, right, column):
    before, after = (
        [row[column] for row in sorted(df.collect())] for df in (left, right)
    )
    assert np.array(after) == pytest.approx(np.array(before), abs=1e-5)


def test_tagger_round_trip_with_unknown_tokens(spark, texts, reloaded, either_way):
    original = Tagger.untrained(vocab_distinct(texts.filter("id = 1")))
    loaded = Tagger.load(reloaded(original.parameters(spark)))
    assert_column_close(
        original.tag(texts, KEY_COLUMNS), loaded.tag(texts, KEY_COLUMNS), "scores"
    )


def test_name_models_round_trip(spark, reloaded):
    df = spark.createDataFrame(
        [(1, "Wipi", "X"), (2, "Az", "Y")], "id int, name string, category string"
    )
    classifier, _ = NameClassifier.fit(df, KEY_COLUMNS, SINGLE_STEP_SCHEDULE)
    generator, _ = NameGenerator.fit(df, KEY_COLUMNS, SINGLE_STEP_SCHEDULE)
    params_df = reloaded(
        classifier.parameters(spark).union(generator.parameters(spark))
    )
    assert_column_close(
        classifier.score(df), NameClassifier.load(params_df).score(df), "scores"
    )
    assert_column_close(
        generator.losses(df), NameGenerator.load(params_df).losses(df), "total_loss"
    )


def test_image_model_round_trip(spark, odd_dir, reloaded):
    images_df = load_digit_images(spark, odd_dir).dropna()
    trained, _ = fit_digit_classifier(
        images_df, LINE_KEY, "digit_wide", SINGLE_STEP_SCHEDULE
    )
    params_df = reloaded(parameter_table(spark, "digit_wide", trained.weights))
    loaded = load_image_model(params_df, "digit_wide")
    assert_column_close(
        trained.transform(images_df), loaded.transform(images_df), "scores"
    )


@pytest.mark.parametrize("lost", ["layer = 'conv2'", "layer = 'out' AND row_no = 9"])
def test_load_rejects_missing_or_truncated_layer(spark, odd_dir, lost):
    with pytest.raises(ValueError, match="shape"):
        load_image_model(
            parameters(spark, odd_dir).filter(f"NOT ({lost})"), "digit_deep"
        )


@pytest.mark.parametrize(
    ("name", "kind"),
    [
        ("tagger", Tagger),
        ("name_rnn", NameClassifier),
        ("name_writer", NameGenerator),
    ],
)
def test_loaded_model_exports_original_parameter_rows(spark, odd_dir, name, kind):
    params_df = parameters(spark, odd_dir)
    rows = collect_tuples(kind.load(params_df).parameters(spark))
    assert sorted(rows) == sorted(
        collect_tuples(params_df.filter(params_df.model == name))
    )
