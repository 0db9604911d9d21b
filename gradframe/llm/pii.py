"""PII detection and redaction using weak supervision, with no labelled examples.

Regex, gazetteer and context labelers vote on candidate spans. Spark counts each pattern of votes
and shape features across the corpus, producing a fixed-size table. From those counts,
expectation-maximisation estimates each labeler's reliability, and the resulting soft labels train a
logistic span classifier. Spark also aggregates the soft labels by word, so that a name labelled in
some contexts is recognised even where every labeler abstains. Detection and redaction are native
Spark expressions and require no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradframe.functions.arrays import array_literal, let
from gradframe.llm.lexicon import mean_weight
from gradframe.llm.pii_labelers import (
    FINDERS,
    LABELERS,
    SHAPE_FEATURES,
    find_candidates,
)
from gradframe.llm.spans import pieces, prefix_scan, span
from gradframe.llm.stages import checkpoint, text_or_empty
from gradframe.runtime import BROADCAST_BYTES_SETTING, fits_broadcast

# Label model priors, and their strength as a pseudo-count of candidates.
PRIOR_POSITIVE_RATE = 0.3
PRIOR_RELIABILITY = 0.9
PRIOR_CANDIDATES = 20.0
# Sample weight of training examples with one vote masked, so the model also uses shape features.
DROPOUT_WEIGHT = 0.05
# For the lexicon: the weight of a candidate with no votes, and the pseudo-count of the prior.
SILENT_WEIGHT = 0.1
PRIOR_MENTIONS = 2.0
MAX_ITERATIONS = 100


def _logit(share: np.ndarray | float) -> np.ndarray:
    return np.log(share) - np.log1p(-share)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, known_positive: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy when it votes, and a soft label for each vote pattern.

    Reliability is estimated only from agreement between labelers. Single votes are uninformative,
    as is the fraction of positive votes, since some labelers rarely vote negative.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    n_votes = counts @ (votes != 0) + PRIOR_CANDIDATES
    reliability = np.full(len(LABELERS), PRIOR_RELIABILITY)
    for _ in range(MAX_ITERATIONS):
        labels = np.where(known_positive, 1.0, _sigmoid(votes @ _logit(reliability)))
        n_correct = (counts * labels) @ (votes > 0) + (counts * (1 - labels)) @ (
            votes < 0
        )
        reliability = (n_correct + PRIOR_CANDIDATES * PRIOR_RELIABILITY) / n_votes
    log_odds = _logit(PRIOR_POSITIVE_RATE) + votes @ _logit(reliability)
    return reliability, np.where(known_positive, 1.0, _sigmoid(log_odds))


def train_classifier(
    evidence: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    reliability: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression weights (bias first), regularised towards the label model's."""
    features = np.column_stack([np.ones(len(evidence)), evidence])
    masked = [
        features * (np.arange(features.shape[1]) != 1 + i) for i in range(len(LABELERS))
    ]
    features, labels = np.concatenate([features, *masked]), np.tile(
        labels, 1 + len(masked)
    )
    counts = np.concatenate([counts, np.tile(DROPOUT_WEIGHT * counts, len(masked))])
    weights = prior = np.r_[
        _logit(PRIOR_POSITIVE_RATE), _logit(reliability), np.zeros(len(SHAPE_FEATURES))
    ]
    # A quarter of the second-moment matrix bounds the Hessian, so every step lowers the loss.
    hessian_bound = (features.T * counts) @ features / 4 + np.eye(len(prior))
    for _ in range(MAX_ITERATIONS):
        errors = counts * (_sigmoid(features @ weights) - labels)
        weights = weights - np.linalg.solve(
            hessian_bound, errors @ features + weights - prior
        )
    return weights


def _collect_gazetteer_words(gazetteer: DataFrame) -> list[str]:
    """Collect the distinct words in ``name``, which are sent to every task with the classifier."""
    words = F.explode(F.regexp_extract_all("name", F.lit(r"[\p{L}'-]+"), 0))
    distinct_words = checkpoint(gazetteer.select(words).distinct())
    if not fits_broadcast(distinct_words):
        raise ValueError(f"the gazetteer's words exceed {BROADCAST_BYTES_SETTING}")
    return sorted(word for (word,) in distinct_words.collect())


def _learn_lexicon(
    candidate_counts: DataFrame, pattern_labels: list[dict], size: int
) -> dict[str, float]:
    """Learn each word's contribution to the log-odds of a name, for the ``size`` most-voted words."""
    schema = "struct<finder int, evidence array<int>, label double, voted boolean>"
    labels = candidate_counts.sparkSession.range(0, 1, 1, 1).select(
        F.inline(array_literal(pattern_labels, schema))
    )
    weight = F.col("count") * F.when(F.col("voted"), 1.0).otherwise(SILENT_WEIGHT)
    positives = F.sum(weight * F.col("label")) + PRIOR_MENTIONS * PRIOR_POSITIVE_RATE
    negatives = F.sum(weight) + PRIOR_MENTIONS - positives
    word_stats = (
        candidate_counts.withColumn("word", F.explode("words"))
        .join(F.broadcast(labels), ["finder", "evidence"])
        .groupBy("word")
        .agg(
            F.sum(F.when(F.col("voted"), F.col("count"))).alias("votes"),
            F.round(
                F.log(positives / negatives) - float(_logit(PRIOR_POSITIVE_RATE)), 3
            ).alias("odds"),
        )
    )
    top_words = (
        word_stats.filter("votes > 0").orderBy(F.desc("votes"), "word").limit(size)
    )
    return dict(top_words.select("word", "odds").collect())


def _max_end_before(max_ends: Column, index: Column) -> Column:
    return F.coalesce(F.get(max_ends, index - 1), F.lit(0))


@dataclass(frozen=True)
class SpanClassifier:
    """PII span classifier with labeler reliabilities and logistic weights for each finder.

    ``names`` extends the person-name gazetteer, and ``lexicon`` holds the learned word weights.
    """

    reliabilities: list[list[float]]
    weights: list[list[float]]
    names: list[str]
    lexicon: dict[str, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        gazetteer: DataFrame | None = None,
        lexicon_size: int = 100_000,
    ) -> SpanClassifier:
        """Fit on all candidate spans in ``text``, falling back to the priors if there are none.

        ``gazetteer`` lists given, family or full names in its ``name`` column; nulls and duplicates
        are ignored. The classifier has weights for at most ``lexicon_size`` words.
        """
        names = [] if gazetteer is None else _collect_gazetteer_words(gazetteer)
        candidates = docs.select(F.inline(find_candidates(text_or_empty(), names)))
        candidate_counts = checkpoint(
            candidates.groupBy("finder", "evidence", "words").count()
        )
        patterns = sorted(
            candidate_counts.groupBy("finder", "evidence").sum("count").collect()
        )
        reliabilities = []
        weights = []
        pattern_labels = []
        for i, finder in enumerate(FINDERS):
            finder_patterns = [
                [*evidence, count]
                for finder_id, evidence, count in patterns
                if finder_id == i
            ]
            matrix = np.array(finder_patterns, float).reshape(
                -1, len(LABELERS) + len(SHAPE_FEATURES) + 1
            )
            votes, counts = matrix[:, : len(LABELERS)], matrix[:, -1]
            known_positive = finder.base & (votes[:, 0] > 0)
            reliability, labels = estimate_reliabilities(votes, counts, known_positive)
            reliabilities.append(reliability.tolist())
            weights.append(
                train_classifier(matrix[:, :-1], counts, labels, reliability).tolist()
            )
            pattern_labels += [
                dict(finder=i, evidence=pattern[:-1], label=label, voted=voted)
                for pattern, label, voted in zip(
                    finder_patterns, labels.tolist(), votes.any(axis=1).tolist()
                )
            ]
        return cls(
            reliabilities,
            weights,
            names,
            _learn_lexicon(candidate_counts, pattern_labels, lexicon_size),
        )

    def spans(self, text: Column, threshold: float = 0.5) -> Column:
        """Return an array of ``(kind, start, end, base, probability)``, sorted by start and finder.

        Base spans are always kept. Other spans are dropped if contained in an earlier span.
        """
        kinds = array_literal([finder.kind for finder in FINDERS], "string")
        base_flags = array_literal([finder.base for finder in FINDERS], "boolean")
        biases = array_literal([weights[0] for weights in self.weights], "double")
        coefficients = array_literal(
            [weights[1:] for weights in self.weights], "array<double>"
        )

        def score_candidate(candidate: Column) -> Column:
            finder = candidate["finder"]
            evidence = candidate["evidence"]
            terms = F.zip_with(
                evidence, coefficients[finder], lambda value, coef: value * coef
            )
            log_odds = F.aggregate(terms, biases[finder], lambda acc, term: acc + term)
            log_odds += mean_weight(candidate["words"], self.lexicon)
            return F.struct(
                kinds[finder].alias("kind"),
                candidate["start"].alias("start"),
                candidate["end"].alias("end"),
                (base_flags[finder] & (evidence[0] > 0)).alias("base"),
                (1 / (1 + F.exp(-log_odds))).alias("probability"),
            )

        def drop_nested_spans(spans: Column) -> Column:
            return let(
                prefix_scan(spans["end"], F.greatest),
                lambda max_ends: F.filter(
                    spans,
                    lambda s, i: s["base"] | (s["end"] > _max_end_before(max_ends, i)),
                ),
            )

        scored = F.transform(find_candidates(text, self.names), score_candidate)
        accepted = F.filter(
            scored, lambda s: s["base"] | (s["probability"] >= threshold)
        )
        return let(accepted, drop_nested_spans)


def _mask_spans(text: Column, spans: Column) -> Column:
    def build_masked_text(max_ends: Column) -> Column:
        def get_gap_before(start: Column, index: Column) -> Column:
            return span(F.least(start, _max_end_before(max_ends, index)), start)

        def build_placeholder(pii_span: Column, index: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(pii_span["kind"]), F.lit("]"))
            return F.when(
                pii_span["start"] >= _max_end_before(max_ends, index), placeholder
            )

        gaps = pieces(
            text,
            F.transform(F.array_append(spans["start"], F.length(text)), get_gap_before),
        )
        parts = F.zip_with(
            gaps,
            F.transform(spans, build_placeholder),
            lambda a, b: F.concat_ws("", a, b),
        )
        return F.array_join(parts, "")

    masked = let(prefix_scan(spans["end"], F.greatest), build_masked_text)
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` detected in ``text`` for each row.

    If no classifier is given, one is fitted on ``docs``. Offsets are in code points. Null and empty
    texts have no spans, and long texts are never truncated. Rows are processed independently, so
    null ids and duplicate rows pass through. Other columns are ignored. Empty input produces an
    empty result.
    """
    classifier = classifier or SpanClassifier.fit(docs)
    return docs.select("doc_id", classifier.spans(text_or_empty()).alias("spans"))


def redact(docs: DataFrame, classifier: SpanClassifier | None = None) -> DataFrame:
    """Replace the spans found by :func:`find_personal_data` with placeholders such as ``[EMAIL]``.

    Overlapping spans share the first span's placeholder. Null texts and other columns are unchanged.
    """
    spans = (classifier or SpanClassifier.fit(docs)).spans(text_or_empty())
    return docs.withColumn(
        "text", let(spans, lambda pii_spans: _mask_spans(F.col("text"), pii_spans))
    )
