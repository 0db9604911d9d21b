"""Constant-time word weight lookups in a column expression, without a join."""

from __future__ import annotations

import zlib
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradframe.functions.arrays import array_literal

# Spark map lookups are linear scans, so words are hash-partitioned into maps of about this size.
BUCKET_WORDS = 16


def mean_weight(words: Column, lexicon: Mapping[str, float]) -> Column:
    """Return the mean weight of ``words``, or 0 for an empty array. Unknown words have weight 0."""
    if not lexicon:
        return F.lit(0.0)
    buckets = [{} for _ in range(len(lexicon) // BUCKET_WORDS + 1)]
    for word, weight in lexicon.items():
        buckets[zlib.crc32(word.encode()) % len(buckets)][word] = weight
    bucket_maps = array_literal(buckets, "map<string, double>")

    def add_weight(acc: Column, word: Column) -> Column:
        return acc + F.zeroifnull(bucket_maps[F.crc32(word) % len(buckets)][word])

    return F.aggregate(words, F.lit(0.0), add_weight) / F.greatest(
        F.size(words), F.lit(1)
    )
