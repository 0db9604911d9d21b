"""Span-level language identification.

A word is a run of letters in a single script. Languages that don't use that script are excluded, and
the rest are scored with hashed character n-grams. Viterbi decoding then labels the words, with a
penalty for every language switch. Model size is independent of corpus size.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradframe import arrow
from gradframe.llm.ragged import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    build_struct_lists,
)
from gradframe.llm.sharing import broadcast_by_value
from gradframe.llm.stages import row_fingerprint, text_bytes, anti_join

UNDETERMINED = "und"
FEATURE_BITS = 17
FEATURES = 1 << FEATURE_BITS
NGRAM_ORDERS = 3
# Caps the broadcast model at 128 MiB.
MAX_LANGUAGES = 256
MIN_SCRIPT_SHARE = 0.01
POOLED_SHARE = 0.01
SLICE_BYTES = 2 << 20
MAX_SCORES = 1 << 24

# Unicode blocks of the major scripts. All other letters share a single fallback script.
SCRIPTS = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
SCRIPT_SLOTS = len(SCRIPTS) + 2


@dataclass(frozen=True)
class Alphabet:
    """Lookup tables from code point to script id and lowercase form; both are 0 for non-letters."""

    script: np.ndarray
    lower: np.ndarray

    @classmethod
    def unicode(cls) -> Alphabet:
        """Build the lookup tables for all Unicode code points."""
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        is_letter = np.strings.isalpha(code_points.view("U1"))
        script = np.full(len(code_points), SCRIPT_SLOTS - 1, np.uint8)
        for script_id, blocks in enumerate(SCRIPTS.values(), 1):
            for first, last in blocks:
                script[first : last + 1] = script_id
        lower = np.zeros_like(code_points)
        lower[is_letter] = [
            ord(chr(code_point).lower()[0])
            for code_point in code_points[is_letter].tolist()
        ]
        return cls(script * is_letter, lower)


class TokenizedTexts:
    """A batch of texts split into words. A word's features cover its letters and the next character."""

    def __init__(self, texts: pa.Array, alphabet: Alphabet):
        decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
        code_points = np.frombuffer(
            " ".join(["", *decoded, ""]).encode("utf-32-le"), np.uint32
        )
        self.text_starts = (
            sizes_to_offsets(np.array([len(text) + 1 for text in decoded])) + 1
        )
        self.scripts = alphabet.script.take(code_points)
        self._lower = alphabet.lower.take(code_points)
        offsets = run_offsets(self.scripts)
        is_word = self.scripts[offsets[:-1]] > 0
        self.starts = offsets[:-1][is_word]
        self.ends = offsets[1:][is_word]
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    def features(self) -> list[np.ndarray]:
        """Hash the n-gram ending at each character, per order; ``FEATURES`` marks gaps between words."""
        ngram_hashes = self._lower * np.uint32(0x9E3779B1)
        features = []
        follows_letter = np.roll(self._lower > 0, 1)
        is_gap = (self._lower == 0) & ~follows_letter
        for _ in range(NGRAM_ORDERS):
            feature_ids = np.where(
                is_gap, FEATURES, ngram_hashes >> (32 - FEATURE_BITS)
            )
            features.append(feature_ids.astype(np.intp))
            # Reset the hash at each word start so that n-grams never span multiple words.
            prefix_hashes = np.roll(
                ngram_hashes ^ (ngram_hashes >> 15), 1
            ) * follows_letter + np.uint32(1)
            ngram_hashes = (
                prefix_hashes * np.uint32(0x85EBCA6B) + self._lower
            ) * np.uint32(0x9E3779B1)
        return features


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the word labels that maximize each text's total score minus ``penalty`` per switch.

    Decoding is vectorized across texts: words are ordered by position, longest text first.
    """
    lengths = np.diff(offsets)
    positions = concat_ranges(0, lengths)
    step_offsets = sizes_to_offsets(np.bincount(positions))
    packed_indices = step_offsets[positions] + np.repeat(
        np.argsort(np.argsort(-lengths)), lengths
    )
    trellis = np.empty_like(scores)
    trellis[packed_indices] = scores
    prev_scores = np.zeros((len(lengths), scores.shape[1]), scores.dtype)
    for start, end in pairwise(step_offsets.tolist()):
        step_scores = trellis[start:end]
        step_scores += prev_scores[: end - start]
        step_scores -= np.maximum.reduce(step_scores, axis=1, keepdims=True)
        prev_scores = np.maximum(step_scores, -penalty)

    # Backtrack, keeping the current label until another outscores it by more than the penalty.
    trellis = trellis[packed_indices]
    best_labels = trellis.argmax(axis=1)
    word_indices = np.arange(len(trellis), dtype=np.int32)
    backpointers = np.maximum.accumulate(
        np.where(trellis < -penalty, word_indices[:, None], -1)
    )
    labels = np.empty(len(trellis), np.int64)
    first, last = offsets[:-1], offsets[1:] - 1
    while (unfinished := last >= first).any():
        first, last = first[unfinished], last[unfinished]
        start = np.maximum(backpointers[last, best_labels[last]] + 1, first)
        labels[concat_ranges(start, last + 1 - start)] = np.repeat(
            best_labels[last], last + 1 - start
        )
        last = start - 1
    return labels


def _count_features(examples: DataFrame, alphabet: Alphabet) -> DataFrame:
    """Count hashed n-grams and scripts per language. Script feature ids start at ``FEATURES``."""
    ddl = "lang string, feature int, n bigint"
    schema = arrow.arrow_schema(ddl)
    broadcast_alphabet = broadcast_by_value(examples.sparkSession, alphabet)

    def count_partition_features(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        arrow.enable_memory_reuse()
        counts_by_lang = defaultdict(
            lambda: np.zeros(FEATURES + SCRIPT_SLOTS, np.int64)
        )
        for chunk in (
            chunk
            for batch in batches
            for chunk in arrow.split_batch(batch, SLICE_BYTES)
        ):
            for lang in chunk["lang"].unique():
                tokens = TokenizedTexts(
                    chunk["text"].filter(pc.equal(chunk["lang"], lang)),
                    broadcast_alphabet.value,
                )
                counts = counts_by_lang[lang.as_py()]
                for feature_ids in tokens.features():
                    counts[:FEATURES] += np.bincount(feature_ids, minlength=FEATURES)[
                        :FEATURES
                    ]
                scripts = tokens.scripts[tokens.starts]
                counts[FEATURES:] += np.bincount(scripts, minlength=SCRIPT_SLOTS)
        for lang, counts in counts_by_lang.items():
            nonzero_ids = np.flatnonzero(counts)
            yield arrow.record_batch(
                [pa.repeat(lang, len(nonzero_ids)), nonzero_ids, counts[nonzero_ids]],
                schema,
            )

    return (
        examples.mapInArrow(count_partition_features, ddl)
        .groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier that stores each language's n-gram log-probabilities and scripts."""

    languages: list[str]
    log_probabilities: np.ndarray
    written_in: np.ndarray
    alphabet: Alphabet

    @classmethod
    def fit(cls, docs: DataFrame) -> LanguageIdentifier:
        """Train on the full ``text`` of every row with a non-null ``lang``."""
        alphabet = Alphabet.unicode()
        examples = docs.filter("lang IS NOT NULL").select(
            F.col("lang").cast("string"), text_bytes()
        )
        if examples.select("lang").distinct().count() > MAX_LANGUAGES:
            raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
        feature_counts = _count_features(examples, alphabet).toArrow()
        languages = sorted(feature_counts["lang"].unique().to_pylist())
        counts = np.zeros((len(languages), FEATURES + SCRIPT_SLOTS))
        lang_ids = pc.index_in(
            feature_counts["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        counts[lang_ids, feature_counts["feature"].to_numpy()] = feature_counts[
            "n"
        ].to_numpy()
        ngram_probs, script_probs = (
            n / n.sum(axis=1, keepdims=True) for n in np.hsplit(counts, [FEATURES])
        )
        pooled_probs = (ngram_probs.sum(axis=0) + 1 / FEATURES) / (len(languages) + 1)
        log_probs = np.log(
            (1 - POOLED_SHARE) * ngram_probs + POOLED_SHARE * pooled_probs,
            dtype=np.float32,
        )
        written_in = script_probs >= MIN_SCRIPT_SHARE
        return cls(languages, np.pad(log_probs, [(0, 0), (0, 1)]), written_in, alphabet)

    def _word_scores(self, tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's score per language, and whether any language uses its script."""
        script_mask = self.written_in[:, tokens.scripts[tokens.starts]]
        scores = np.full(script_mask.shape, -np.inf, np.float32)
        features = tokens.features()
        for lang_id in np.flatnonzero(script_mask.any(axis=1)):
            log_probs = sum(
                self.log_probabilities[lang_id].take(feature_ids)
                for feature_ids in features
            )
            word_scores = np.add.reduceat(log_probs, tokens.starts) / NGRAM_ORDERS
            np.copyto(scores[lang_id], word_scores, where=script_mask[lang_id])
        has_known_script = script_mask.any(axis=0)
        scores[:, ~has_known_script] = 0
        return np.ascontiguousarray((scores - scores.max(axis=0)).T), has_known_script

    def _label(self, texts: pa.Array, switch_penalty: float) -> list[arrow.Values]:
        tokens = TokenizedTexts(texts, self.alphabet)
        if not (self.languages and len(tokens.starts)):
            return [
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                [[]] * len(texts),
            ]
        scores, has_known_script = self._word_scores(tokens)
        labels = viterbi_decode(scores, tokens.bounds, switch_penalty)
        word_rows = parent_indices(np.diff(tokens.bounds))
        offsets = run_offsets(word_rows, labels)
        span_starts = offsets[:-1]
        span_rows = word_rows[offsets[:-1]]
        span_labels = labels[offsets[:-1]]

        span_scores = np.add.reduceat(scores, span_starts, dtype=np.float64)
        odds = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
        confidence = odds[np.arange(len(span_starts)), span_labels] / odds.sum(axis=1)
        lengths = tokens.ends - tokens.starts
        support = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            support,
            (span_rows, span_labels),
            confidence * np.add.reduceat(lengths * has_known_script, span_starts),
        )
        n_letters = np.bincount(word_rows, lengths, len(texts))

        lang_names = pa.array([*self.languages, UNDETERMINED])
        text_starts = tokens.text_starts[span_rows]
        start = tokens.starts[span_starts] - text_starts
        end = tokens.ends[offsets[1:] - 1] - text_starts
        return [
            lang_names.take(
                np.where(n_letters > 0, support.argmax(axis=1), len(self.languages))
            ),
            support.max(axis=1) / np.maximum(n_letters, 1),
            build_struct_lists(
                {"start": start, "end": end, "lang": lang_names.take(span_labels)},
                span_rows,
                len(texts),
            ),
        ]

    def identify(self, docs: DataFrame, switch_penalty: float = 12.0) -> DataFrame:
        """Predict the language of each row from its text alone.

        Returns ``doc_id``, ``lang_pred``, ``score`` and ``spans``. ``spans`` lists
        ``(start, end, lang)`` with offsets in code points. ``score`` is the fraction of letters in
        the predicted language, weighted by span confidence; ties are broken by language name. Text
        that is null or has no letters is labeled ``und`` with score 0, as is all text if the model
        has no languages. Texts are never truncated. Null ids and duplicate rows are preserved,
        other columns are ignored, and empty input produces an empty result.
        """
        broadcast_model = broadcast_by_value(docs.sparkSession, self)
        return arrow.add_columns(
            docs.select("doc_id", text_bytes()),
            lambda batch: broadcast_model.value._label(batch["text"], switch_penalty),
            "lang_pred string, score double, spans array<struct<start int, end int, lang string>>",
            drop=["text"],
            slice_values=min(SLICE_BYTES, MAX_SCORES // max(len(self.languages), 1)),
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Keep the rows whose language score is at least ``min_score``, preserving all columns."""
        predictions = self.identify(
            docs.select(row_fingerprint().alias("doc_id"), "text")
        )
        rejected_ids = predictions.filter(F.col("score") < min_score).select("doc_id")
        return anti_join(docs, row_fingerprint(), rejected_ids)
