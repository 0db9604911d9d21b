"""Spark expressions for arrays of text spans that scale to many spans per document."""

from __future__ import annotations

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradframe.functions.arrays import let


def span(start: Column, end: Column) -> Column:
    """Build a half-open ``[start, end)`` span of 0-based code point offsets."""
    return F.struct(start.alias("start"), end.alias("end"))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, doubling the stride on each pass (Hillis-Steele)."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(values: Column) -> Column:
        max_exponent = F.ceil(F.log2(F.size(values) + 1)).cast("int")
        return F.aggregate(F.sequence(F.lit(0), max_exponent), values, scan_step)

    return let(values, scan)


def pieces(text: Column, spans: Column) -> Column:
    """Extract each span's substring, using fixed-width UTF-32 to avoid rescanning the text."""

    def extract_span(utf32: Column, s: Column) -> Column:
        span_bytes = F.substring(utf32, 4 * s["start"] + 1, 4 * (s["end"] - s["start"]))
        # The decoder strips one byte order mark, so prepend one to preserve any in the text.
        return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")

    encoded = F.encode(text, "UTF-32")
    return let(
        encoded, lambda utf32: F.transform(spans, lambda s: extract_span(utf32, s))
    )
