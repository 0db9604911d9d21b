"""Detect license notices with an exact set-similarity join between text blocks and templates.

A token is a word bigram. Blocks overlap by 50%, so any passage of up to ``block_stride`` words fits
entirely in one block, and longer templates are split into overlapping excerpts of that length.
Tokens that appear in no template cannot contribute to containment, so they are filtered out during
the scan. Templates are a regular DataFrame, broadcast only when their measured size is small enough.
Everything is implemented with native Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradframe.functions.arrays import collect_in_order, array_literal, sliding_windows
from gradframe.llm.license_templates import TEMPLATES, Template
from gradframe.llm.stages import checkpoint, text_or_empty
from gradframe.llm.words import PLAIN_WORD, extract_lowercase_words
from gradframe.operators.joins import lookup
from gradframe.runtime import no_broadcast

BIGRAM_COLUMNS = ["word", "next_word"]
POSITION_COLUMNS = ["row", "position"]


def build_template_table(
    spark: SparkSession, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Build a DataFrame of ``label``, ``text`` and ``verbatim`` that can be unioned with more templates."""
    element_type = "struct<label string, text string, verbatim boolean>"
    return spark.range(0, 1, 1, 1).select(
        F.inline(array_literal(map(asdict, templates), element_type))
    )


def _split_templates(templates: DataFrame, length: int) -> DataFrame:
    """Split templates into excerpts of ``length`` words with 50% overlap; the last is end-aligned."""
    verbatim = F.col("verbatim") if "verbatim" in templates.columns else F.lit(False)
    tokenized = templates.select(
        "label",
        verbatim.eqNullSafe(True).alias("verbatim"),
        extract_lowercase_words(text_or_empty(), PLAIN_WORD).alias("words"),
    )
    last_start = F.greatest(F.size("words") - length, F.lit(0))
    starts = F.array_append(
        F.sequence(F.lit(0), last_start, F.lit(length // 2)), last_start
    )
    return (
        tokenized.filter("label IS NOT NULL AND size(words) > 0")
        .withColumn("start", F.explode(starts))
        .select(
            "label",
            "verbatim",
            F.slice("words", F.col("start") + 1, length).alias("words"),
        )
        .distinct()
        .withColumn("excerpt", F.monotonically_increasing_id())
    )


def _explode_bigrams(texts: DataFrame) -> DataFrame:
    """Explode ``words`` into (word, next word) rows. A text with no words still yields one row."""
    bigrams = F.posexplode_outer(sliding_windows(F.array_append("words", ""), 2)).alias(
        "position", "pair"
    )
    return texts.select("*", bigrams).select(
        *(name for name in texts.columns if name != "words"),
        F.zeroifnull("position").alias("position"),
        *(F.col("pair")[str(i)].alias(name) for i, name in enumerate(BIGRAM_COLUMNS)),
    )


def _find_token_positions(
    docs: DataFrame, vocabulary: DataFrame, unigrams: DataFrame
) -> DataFrame:
    """Locate vocabulary tokens and single-word templates. Position 0 is kept for every input row."""
    tokenized = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        extract_lowercase_words(text_or_empty(), PLAIN_WORD).alias("words"),
    )
    bigrams = _explode_bigrams(
        tokenized.withColumn("n_words", F.size("words").cast("bigint"))
    )
    return (
        lookup(
            lookup(bigrams, vocabulary, BIGRAM_COLUMNS, POSITION_COLUMNS),
            unigrams,
            ["word"],
            POSITION_COLUMNS,
        )
        .select(*POSITION_COLUMNS, "doc_id", "n_words", "token", "named")
        .filter("position = 0 OR token IS NOT NULL OR named IS NOT NULL")
    )


def _rank_by_frequency(vocabulary: DataFrame, hits: DataFrame) -> DataFrame:
    """Add a ``rank`` to the vocabulary, ordered by ascending token frequency in the corpus."""
    token_counts = vocabulary.join(
        no_broadcast(hits.groupBy("token").count()), "token", "left"
    )
    by_frequency = token_counts.orderBy("count", "token")
    return by_frequency.select(
        *BIGRAM_COLUMNS, "token", F.monotonically_increasing_id().alias("rank")
    )


def _build_prefix_index(tokens: DataFrame, min_percent: int) -> DataFrame:
    """Index each excerpt by enough of its rarest tokens that any matching block must contain one."""
    size = F.size("wanted")
    min_overlap = F.when(F.col("verbatim"), size).otherwise(
        F.ceil(min_percent * size / 100).cast("int")
    )
    return (
        tokens.groupBy("excerpt", "label", "verbatim")
        .agg(collect_in_order("rank", "position").alias("wording"))
        .withColumn("wanted", F.sort_array(F.array_distinct("wording")))
        .withColumn("need", min_overlap)
        .withColumn("rank", F.explode(F.slice("wanted", 1, size - F.col("need") + 1)))
    )


def _match_blocks(hits: DataFrame, index: DataFrame, block_stride: int) -> DataFrame:
    """Join blocks to the excerpts they contain, emitting each pair once, on its rarest common token."""
    stride_index = F.floor(F.col("position") / block_stride)
    blocks = (
        hits.withColumn(
            "block",
            F.explode(F.sequence(F.greatest(stride_index - 1, F.lit(0)), stride_index)),
        )
        .groupBy("row", "block")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("position", "rank"))).alias(
                "places"
            )
        )
        .withColumn("held", F.sort_array(F.array_distinct(F.map_values("places"))))
    )
    probes = blocks.select("*", F.posexplode_outer("held").alias("rarer", "rank"))
    return (
        lookup(probes, index, ["rank"], ["row", "block"], "inner")
        .filter(F.size("held") >= F.col("need"))
        .filter(F.size("held") - F.col("rarer") >= F.col("need"))
        .withColumn("common", F.array_intersect("held", "wanted"))
        .filter(
            (F.array_min("common") == F.col("rank"))
            & (F.size("common") >= F.col("need"))
        )
    )


def _extract_notices(block_stride: int) -> Column:
    """Return a matched block's notices. Verbatim notices must start in the block's first half."""
    tokens_by_position = F.col("places")

    def build_notice(start: Column, last: Column) -> Column:
        containment = (F.size("common") / F.size("wanted")).alias("containment")
        span = start.alias("start"), (last + 2).alias("end")
        return F.struct(*span, "label", "verbatim", containment)

    def is_verbatim_start(start: Column) -> Column:
        candidate = F.transform(
            "wording", lambda _, offset: tokens_by_position[start + offset]
        )
        return (F.floor(start / block_stride) == F.col("block")) & (
            candidate == F.col("wording")
        )

    starts = F.filter(F.map_keys(tokens_by_position), is_verbatim_start)
    match_positions = F.map_keys(
        F.map_filter(
            tokens_by_position, lambda _, token: F.array_contains("common", token)
        )
    )
    return F.when(
        F.col("verbatim"),
        F.transform(
            starts, lambda start: build_notice(start, start + F.size("wording") - 1)
        ),
    ).otherwise(
        F.array(
            build_notice(F.array_min(match_positions), F.array_max(match_positions))
        )
    )


def _match_single_word_templates(positions: DataFrame) -> DataFrame:
    """Return a notice for every occurrence of a single-word template."""
    span = F.col("position").alias("start"), (F.col("position") + 1).alias("end")
    notice = F.struct(*span, "label", "verbatim", F.lit(1.0).alias("containment"))
    return positions.select(*POSITION_COLUMNS, F.inline("named")).select(
        "row", notice.alias("notice")
    )


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | Sequence[Template] = TEMPLATES,
    min_percent: int = 80,
    block_stride: int = 48,
) -> DataFrame:
    """Find every text block that contains at least ``min_percent`` of a template's tokens.

    ``templates`` may be a DataFrame of any size with ``label``, ``text`` and optionally ``verbatim``.
    Templates longer than ``block_stride`` words, such as full licenses, are matched per excerpt.
    Templates with no label or no words never match.

    Returns ``doc_id``, ``n_words`` and ``notices`` for every row. ``notices`` is a sorted list of
    ``(start, end, label, verbatim, containment)`` with zero-based, end-exclusive word offsets. Null
    or empty text has no words, and long text is never truncated. Rows are processed independently,
    so null ids and duplicate rows are preserved. Other columns are ignored. Empty input returns an
    empty result.
    """
    if block_stride < 2 or not 0 < min_percent <= 100:
        raise ValueError(
            "block_stride is at least 2, and min_percent lies between 1 and 100"
        )
    if not isinstance(templates, DataFrame):
        templates = build_template_table(docs.sparkSession, templates)
    excerpts = checkpoint(_split_templates(templates, block_stride))
    tokens = _explode_bigrams(excerpts).filter("next_word != ''")
    vocabulary = (
        tokens.select(BIGRAM_COLUMNS)
        .distinct()
        .withColumn("token", F.monotonically_increasing_id())
    )
    unigrams = (
        excerpts.filter("size(words) = 1")
        .groupBy(F.col("words")[0].alias("word"))
        .agg(F.collect_list(F.struct("label", "verbatim")).alias("named"))
    )
    vocabulary = checkpoint(vocabulary)
    unigrams = checkpoint(unigrams)

    positions = checkpoint(_find_token_positions(docs, vocabulary, unigrams))
    hits = positions.filter("token IS NOT NULL").select(*POSITION_COLUMNS, "token")
    ranks = checkpoint(_rank_by_frequency(vocabulary, hits))
    index = checkpoint(
        _build_prefix_index(
            lookup(tokens, ranks, BIGRAM_COLUMNS, ["excerpt"]), min_percent
        )
    )
    notices = (
        _match_blocks(
            lookup(hits, ranks.drop(*BIGRAM_COLUMNS), ["token"], POSITION_COLUMNS),
            index,
            block_stride,
        )
        .select("row", F.explode(_extract_notices(block_stride)).alias("notice"))
        .union(_match_single_word_templates(positions))
        .groupBy("row")
        .agg(F.sort_array(F.collect_set("notice")).alias("notices"))
    )
    return (
        positions.filter("position = 0")
        .join(no_broadcast(notices), "row", "left")
        .select("doc_id", "n_words", F.coalesce("notices", F.array()).alias("notices"))
    )
