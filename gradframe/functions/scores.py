"""Convert arrays of raw class scores (logits) to probabilities, rankings and losses."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradframe.functions.arrays import ColumnOrName, to_column, array_literal, let


def _with_log_softmax(
    scores: ColumnOrName, body: Callable[[Callable], Column]
) -> Column:
    """Call ``body`` with a function that maps a score to its log-probability.

    The row's maximum is subtracted first, so scores in the thousands don't overflow.
    """

    def normalize(max_score: Column) -> Column:
        sum_exp = F.aggregate(
            scores, F.lit(0.0), lambda acc, z: acc + F.exp(z - max_score)
        )
        return let(
            F.log(sum_exp),
            lambda log_sum_exp: body(lambda z: z - max_score - log_sum_exp),
        )

    return let(F.array_max(scores).cast("double"), normalize)


def log_softmax(scores: ColumnOrName) -> Column:
    """Return the natural log-probability of each class."""
    return _with_log_softmax(scores, lambda log_prob: F.transform(scores, log_prob))


def softmax(scores: ColumnOrName) -> Column:
    """Return the probability of each class."""
    return _with_log_softmax(
        scores, lambda log_prob: F.transform(scores, lambda z: F.exp(log_prob(z)))
    )


def _element_at(values: ColumnOrName, index: ColumnOrName) -> Column:
    return F.get(values, to_column(index).try_cast("int"))


def class_log_probability(scores: ColumnOrName, class_id: ColumnOrName) -> Column:
    """Return the log-probability of ``class_id``, or null if the id is out of range."""
    return _with_log_softmax(
        scores, lambda log_prob: log_prob(_element_at(scores, class_id))
    )


def class_probability(scores: ColumnOrName, class_id: ColumnOrName) -> Column:
    """Return the probability of ``class_id``, or null if the id is out of range."""
    return F.exp(class_log_probability(scores, class_id))


def argmax(scores: ColumnOrName) -> Column:
    """Return the zero-based index of the highest score, breaking ties by lowest index."""
    return F.array_position(scores, F.array_max(scores)) - 1


def max_probability(scores: ColumnOrName) -> Column:
    """Return the probability of the most likely class."""
    return class_probability(scores, argmax(scores))


def cross_entropy(scores: ColumnOrName, label: ColumnOrName) -> Column:
    """Compute the negative log-probability of the true class from raw scores."""
    return 0.0 - class_log_probability(scores, label)


def negative_log_likelihood(log_probs: ColumnOrName, label: ColumnOrName) -> Column:
    """Compute the negative log-probability of the true class from log-probabilities."""
    return 0.0 - _element_at(log_probs, label)


def top_classes(scores: ColumnOrName, k: int) -> Column:
    """Return the top ``k`` classes as ``(rank, class_id, log_prob)``, lowest id first on ties."""
    entries = F.transform(
        scores, lambda z, i: F.struct((-z).alias("cost"), i.alias("class_id"))
    )
    top_k = F.slice(F.sort_array(entries), 1, k)

    def build_ranking(log_prob: Callable) -> Column:
        return F.transform(
            top_k,
            lambda entry, index: F.struct(
                (index + 1).alias("rank"),
                entry["class_id"].cast("bigint").alias("class_id"),
                log_prob(-entry["cost"]).alias("log_prob"),
            ),
        )

    return _with_log_softmax(scores, build_ranking)


def class_name(class_id: ColumnOrName, names: Sequence[str]) -> Column:
    """Look up the name for ``class_id`` in a model's class list."""
    return _element_at(array_literal(names, "string"), class_id)


def class_id(name: ColumnOrName, names: Sequence[str]) -> Column:
    """Return the index of ``name`` in a model's class list, or null if it is not found."""
    return (
        F.nullif(
            F.array_position(array_literal(names, "string"), to_column(name)), F.lit(0)
        )
        - 1
    )
