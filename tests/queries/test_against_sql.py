"""Test that queries return the same rows and column types as their reference SQL."""

import pytest

from gradframe.plans import (
    batches,
    images,
    language,
    logs,
    names,
    scores,
    sequences,
    text,
    vectors,
)
from tests.support.frames import assert_matches_sql

WITH_DICTIONARY_JOINS = [
    (text.encode_tokens, text.ENCODED_SENTENCES_SQL),
    (text.encode_tagged_sentences, text.ENCODED_TAGGED_SENTENCES_SQL),
    (text.bag_of_words, text.WORD_COUNTS_SQL),
    (text.embedding_lookup, text.CONTEXT_VECTORS_SQL),
    (language.score_sentences, language.SENTENCE_LANGUAGES_SQL),
    (language.term_weights, language.TERM_WEIGHTS_SQL),
    (names.group_lines, names.NUMBERED_NAMES_SQL),
    (images.standardize_batches, images.BATCH_STANDARD_CHANNELS_SQL),
    (scores.decode_labels, scores.BEST_LANGUAGE_SQL),
]

OTHER_CASES = [
    (text.tokenize, text.DOCUMENT_TOKENS_SQL),
    (text.vocab_distinct, text.SORTED_VOCABULARY_SQL),
    (text.vocab_first_seen, text.FIRST_SEEN_VOCABULARY_SQL),
    (text.vocab_merge, text.MERGED_VOCABULARY_SQL),
    (text.word_ngrams, text.WORD_TRIGRAMS_SQL),
    (text.cbow_windows, text.CENTRE_WORDS_SQL),
    (text.char_ngrams, text.CHARACTER_TRIGRAMS_SQL),
    (language.score_next_words, language.NEXT_WORDS_SQL),
    (language.score_centre_words, language.PASSAGE_LOSSES_SQL),
    (sequences.recurrent_states, sequences.STEP_STATES_SQL),
    (sequences.recurrent_state_upsert, sequences.FINAL_STATES_SQL),
    (sequences.score_sequence_steps, sequences.STEP_PREDICTIONS_SQL),
    (names.ascii_fold, names.FOLDED_NAMES_SQL),
    (names.one_hot_sequence, names.NAME_INDICATORS_SQL),
    (names.category_index, names.CATEGORY_INDEX_SQL),
    (names.head_rows, names.FIRST_NAMES_SQL),
    (names.lookup_rows, names.ONE_CATEGORY_SQL),
    (names.next_char_targets, names.NEXT_CHARACTERS_SQL),
    (names.writer_step_features, names.GENERATOR_STEP_FEATURES_SQL),
    (images.digit_tensors, images.DIGIT_TENSORS_SQL),
    (images.stack_channels, images.STACKED_SCENES_SQL),
    (images.standardize_channels, images.STANDARD_CHANNELS_SQL),
    (images.max_pool, images.POOLED_CHANNELS_SQL),
    (vectors.split_features_label, vectors.LINE_FEATURES_SQL),
    (vectors.dataset_shape, vectors.TENSOR_SHAPES_SQL),
    (vectors.standardize_features, vectors.STANDARD_READINGS_SQL),
    (vectors.linear_project, vectors.PROJECTED_EMBEDDINGS_SQL),
    (vectors.model_parameters, vectors.LAYER_SIZES_SQL),
    (batches.ordered_batches, batches.READING_BATCHES_SQL),
    (scores.class_probabilities, scores.CLASS_PROBABILITIES_SQL),
    (scores.topk_labels, scores.TOP_LANGUAGES_SQL),
    (scores.run_accuracy_loss, scores.RUN_QUALITY_SQL),
    (scores.task_log_loss, scores.TASK_LOSS_SQL),
    (scores.confusion_matrix, scores.TASK_CONFUSION_SQL),
    (scores.write_label_csv, scores.DIGIT_LABELS_SQL),
    (scores.write_probability_csv, scores.ICEBERG_PROBABILITIES_SQL),
    (logs.epoch_loss, logs.EPOCH_LOSS_SQL),
    (logs.loss_curve, logs.LOSS_CURVE_SQL),
    (logs.training_report, logs.PROGRESS_SQL),
]


def parametrize_queries(cases):
    return pytest.mark.parametrize(
        ("query", "sql"), cases, ids=[q.__name__ for q, _ in cases]
    )


@parametrize_queries(OTHER_CASES)
def test_query_matches_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@parametrize_queries(WITH_DICTIONARY_JOINS)
def test_query_matches_sql_for_any_dictionary_size(
    spark, data_dir, either_way, query, sql
):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
