"""Tests for incrementally training a saved word model on new texts and vocabulary."""

import numpy as np
import pytest

from gradframe.arrow import dataframe_from_rows
from gradframe.models.network import Model
from gradframe.plans import language
from tests.support.frames import assert_matches_sql, settings, collect_tuples

KEY_COLUMNS = ["doc_id"]
KNOWN_WORDS = ["absent", *(f"old{i}" for i in range(9))]
NEW_WORDS = [f"new{i}" for i in range(6)]
WORD_CYCLE = KNOWN_WORDS[1:] + NEW_WORDS


def collect_embeddings(spark, word_model):
    return np.array(
        [
            vector
            for _, vector in sorted(
                collect_tuples(word_model.model.vector_table(spark))
            )
        ]
    )


@pytest.fixture
def texts(spark):
    """Return documents in which each token is determined by the previous token."""
    rows = [(i, (WORD_CYCLE * 4)[i : i + 20]) for i in range(30)] + [
        (-1, None),
        (-2, []),
    ]
    return dataframe_from_rows(spark, rows, "doc_id bigint, tokens array<string>")


def test_update_preserves_existing_token_ids_and_appends_new_tokens(spark, data_dir):
    result_df = language.word_model_update(spark, data_dir)
    assert_matches_sql(
        result_df.drop("vector"), language.EXTENDED_VOCABULARY_SQL, data_dir
    )
    vectors = [
        tuple(vector) for (vector,) in collect_tuples(result_df.select("vector"))
    ]
    assert np.isfinite(vectors).all() and len(set(vectors)) == len(vectors)
