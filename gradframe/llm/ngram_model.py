"""A corpus-wide n-gram language model, stored as a sharded Elias-Fano trie.

Smoothing uses interpolated absolute discounting. The model is unpruned and grows with the corpus,
so no process holds more than one shard: n-grams are shuffled to the shard that owns them for both
counting and lookup.
"""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass
from functools import reduce
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradframe import arrow
from gradframe.llm.ngram_routing import (
    MESSAGE_SCHEMA,
    START,
    FrequentContexts,
    NgramBatch,
    IncomingNgrams,
    OutgoingNgrams,
    extend,
)
from gradframe.llm.ngram_trie import PROBABILITIES, Level, Trie, encode_trie, quantise
from gradframe.llm.ragged import concat_indices, pack_lists, unpack
from gradframe.llm.sharing import broadcast_by_value
from gradframe.llm.stages import map_slices, checkpoint, text_bytes
from gradframe.operators.joins import group_round_robin
from gradframe.runtime import fits_broadcast, new_scratch_path, task_count
from gradframe.sources.folders import HadoopPath

LOCAL_FILE_SCHEME = "file:"
SLICE_BYTES = 6 << 20
# N-grams sampled per shard to detect skew. A context estimated to fill a quarter of a shard is
# considered frequent and is split across shards.
SAMPLES_PER_SHARD = 1024
LAYOUT_SCHEMA = "order int, discount double, shards int"
SHARD_SCHEMA = (
    "shard int, file string, image binary, tokens bigint, words double, "
    "spread array<struct<key bigint, count bigint, continuations double>>"
)
RESPONSE_SCHEMA = "asker int, shard int, counts binary, codes binary"
SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"


@dataclass(frozen=True)
class Layout:
    """The settings that a model's shards were built with."""

    order: int
    discount: float
    shards: int


def _to_arrow_table(columns: list[arrow.Values], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_batches([arrow.record_batch(columns, schema)])


def _round_up_partitions(min_partitions: float, spark: SparkSession) -> int:
    """Round ``min_partitions`` up to a positive multiple of the task count."""
    return task_count(spark) * max(math.ceil(min_partitions / task_count(spark)), 1)


def _load_frequent_contexts(contexts: DataFrame) -> FrequentContexts:
    if not fits_broadcast(contexts):
        raise ValueError("too many contexts outgrow a shard; raise shard_tokens")
    return FrequentContexts(
        *(column.to_numpy() for column in contexts.toArrow().sort_by("key").columns)
    )


def _plan_shards(
    texts: DataFrame, order: int, shard_tokens: int
) -> tuple[int, FrequentContexts]:
    """Choose the shard count and the frequent contexts to split. Neither affects any probability."""
    stride = max(shard_tokens // SAMPLES_PER_SHARD, 1)

    def sample_contexts(batch: pa.RecordBatch) -> list[np.ndarray]:
        ngrams = NgramBatch(batch["text"], order)
        is_sampled = (
            np.random.default_rng(batch.nbytes).random(len(ngrams.heads)) * stride < 1
        )
        contexts = accumulate(
            ngrams.tails[is_sampled].T[:-1], extend, initial=ngrams.heads[is_sampled]
        )
        return [np.concatenate(list(contexts))]

    sample_counts = checkpoint(
        map_slices(texts, sample_contexts, "key bigint").groupBy("key").count()
    )
    num_samples = (sample_counts.agg(F.sum("count")).first()[0] or 0) / (order - 1)
    num_shards = _round_up_partitions(
        num_samples * stride / shard_tokens, texts.sparkSession
    )
    is_frequent = F.col("count") >= max(num_samples / num_shards / 4, 4)
    return num_shards, _load_frequent_contexts(
        sample_counts.filter(is_frequent).select("key")
    )


def _count_frequent_contexts(
    texts: DataFrame, order: int, frequent: FrequentContexts
) -> FrequentContexts:
    """Compute exact global counts for frequent contexts, since each shard sees only a partial count."""
    frequent_bc = broadcast_by_value(texts.sparkSession, frequent)

    def count_contexts(batch: pa.RecordBatch) -> list[np.ndarray]:
        _, frequent_hits = NgramBatch(batch["text"], order).route(frequent_bc.value)
        indices, counts = np.unique(
            concat_indices([idx for _, idx in frequent_hits]), return_counts=True
        )
        return [frequent_bc.value.keys[indices], counts]

    counts = map_slices(texts, count_contexts, "key bigint, n bigint")
    return _load_frequent_contexts(checkpoint(counts.groupBy("key").sum("n")))


def _build_shard(
    messages: pa.Table, layout: Layout, frequent: FrequentContexts
) -> dict:
    """Build one shard's serialized trie (``image``) and its partial aggregates for the global totals.

    A frequent context's node appears in multiple shards. Each shard weights it by its local
    fraction of the node's occurrences, so the node is counted exactly once overall.
    """
    incoming = IncomingNgrams(messages, layout.order)
    counts = unpack(messages["counts"], np.uint32)[0]

    def count_occurrences(
        keys: np.ndarray, node_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        local_counts = np.bincount(node_idx, counts).astype(np.int64)
        frequent_nodes, context_idx = frequent.find(keys)
        global_counts = local_counts.copy()
        global_counts[frequent_nodes] = frequent.counts[context_idx]
        return local_counts, global_counts, frequent_nodes

    roots, node_idx = np.unique(incoming.heads, return_inverse=True)
    node_idx = np.repeat(node_idx, incoming.repeats)
    local_counts, root_counts, frequent_nodes = count_occurrences(roots, node_idx)
    is_token = roots != START
    stats = {
        "tokens": local_counts @ is_token,
        "words": (local_counts / root_counts) @ is_token,
        "spread": [],
    }

    vocabulary, tail_ids = np.unique(
        incoming.tails.astype(np.int64), return_inverse=True
    )
    keys, totals, levels = roots, root_counts, []
    for word_ids in tail_ids.T:
        pairs, node_idx = np.unique(
            node_idx * len(vocabulary) + word_ids, return_inverse=True
        )
        parents, words = np.divmod(pairs, len(vocabulary))
        child_keys = extend(keys[parents], vocabulary[words].view(np.uint64))
        local_counts, child_totals, frequent_children = count_occurrences(
            child_keys, node_idx
        )
        continuations = np.bincount(parents, local_counts / child_totals)
        probabilities = (child_totals - layout.discount) / totals[parents]
        backoffs = layout.discount * continuations / totals
        levels.append(Level(parents, words, probabilities, backoffs))
        stats["spread"] += zip(
            keys[frequent_nodes], totals[frequent_nodes], continuations[frequent_nodes]
        )
        keys, totals, frequent_nodes = child_keys, child_totals, frequent_children
    return stats | {"image": encode_trie(roots, root_counts, vocabulary, levels)}


def _store_shard(shard: dict, folder: str) -> dict:
    """Write the trie to a memory-mappable file if ``folder`` is mounted; otherwise keep it in the row."""
    if not folder.startswith(LOCAL_FILE_SCHEME):
        return shard
    # Each task attempt writes its own file; only the successful attempt's file is recorded.
    filename = f"trie-{shard['shard']}-{TaskContext.get().taskAttemptId()}.arrow"
    Path(folder.removeprefix(LOCAL_FILE_SCHEME), filename).write_bytes(shard["image"])
    return shard | {"file": filename, "image": None}


def _open_shard(shard: pa.Table, folder: str) -> Trie:
    if not len(shard):
        return Trie()
    if filename := shard["file"][0].as_py():
        return Trie.mapped(f"{folder.removeprefix(LOCAL_FILE_SCHEME)}/{filename}")
    return Trie(shard["image"][0].as_buffer())


@dataclass(frozen=True)
class NgramModel:
    """A model stored in ``folder``, trained on ``tokens`` tokens with a vocabulary size of ``words``."""

    folder: str
    layout: Layout
    frequent: FrequentContexts
    tokens: int
    words: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        order: int = 3,
        discount: float = 0.75,
        shard_tokens: int = 1 << 20,
    ) -> NgramModel:
        """Count all n-grams in the ``text`` column and save the model to a new folder.

        The folder defaults to a path under the shared folder and may be on any file system the
        session can access. If it is mounted, tasks memory-map the shard files; otherwise Spark
        stores and distributes the shards as binary rows. Null text is treated as empty, and
        duplicate rows are each counted. Empty input produces an empty vocabulary.
        """
        if order < 2 or not 0 < discount < 1:
            raise ValueError(
                "the order is at least 2, and the discount lies between 0 and 1"
            )
        spark = docs.sparkSession
        texts = docs.select(text_bytes())
        folder = HadoopPath(
            spark, folder or new_scratch_path(spark, "ngrams")
        ).qualified()
        num_shards, frequent = _plan_shards(texts, order, shard_tokens)
        frequent_bc = broadcast_by_value(
            spark, _count_frequent_contexts(texts, order, frequent)
        )
        layout = Layout(order, discount, num_shards)
        schema = arrow.arrow_schema(SHARD_SCHEMA)
        arrow.dataframe_from_rows(
            spark, [astuple(layout)], LAYOUT_SCHEMA
        ).write.parquet(f"{folder}/layout")

        def route_ngrams(batch: pa.RecordBatch) -> list[arrow.Values]:
            ngrams = NgramBatch(batch["text"], order)
            outgoing = OutgoingNgrams(
                ngrams, ngrams.route(frequent_bc.value)[0], num_shards
            )
            return [
                *outgoing.messages(),
                pack_lists(outgoing.counts.astype(np.uint32), outgoing.shard_bounds),
            ]

        def build_and_store(key: tuple, messages: pa.Table) -> pa.Table:
            arrow.enable_memory_reuse()
            shard = {
                "shard": key[0].as_py(),
                **_build_shard(messages, layout, frequent_bc.value),
            }
            return pa.Table.from_pylist([_store_shard(shard, folder)], schema)

        messages = map_slices(
            texts, route_ngrams, f"{MESSAGE_SCHEMA}, counts binary", SLICE_BYTES
        )
        shards = group_round_robin(messages, "shard", task_count(spark)).applyInArrow(
            build_and_store, SHARD_SCHEMA
        )
        checkpoint(shards).hint("rebalance").write.parquet(f"{folder}/shards")
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NgramModel:
        """Load a model saved to ``folder`` by :meth:`fit`."""
        folder = HadoopPath(spark, folder).qualified()
        layout = Layout(
            *spark.read.schema(LAYOUT_SCHEMA).parquet(f"{folder}/layout").first()
        )
        shards = spark.read.schema(SHARD_SCHEMA).parquet(f"{folder}/shards")
        num_tokens, vocab_size = shards.agg(F.sum("tokens"), F.sum("words")).first()
        by_context = shards.select(F.inline("spread")).groupBy("key")
        frequent = by_context.agg(F.max("count"), F.round(F.sum("continuations")))
        return cls(
            folder,
            layout,
            _load_frequent_contexts(frequent),
            num_tokens or 0,
            round(vocab_size or 0),
        )

    def _ask(self, texts: pa.Array) -> tuple[NgramBatch, list, OutgoingNgrams]:
        ngrams = NgramBatch(texts, self.layout.order)
        routes, frequent_hits = ngrams.route(self.frequent)
        return ngrams, frequent_hits, OutgoingNgrams(ngrams, routes, self.layout.shards)

    def _receive(
        self, texts: pa.Array, responses: pa.Table
    ) -> tuple[NgramBatch, np.ndarray, np.ndarray]:
        """Decode shard responses into counts and quantized codes for the n-grams in ``texts``."""
        ngrams, frequent_hits, outgoing = self._ask(texts)
        positions = outgoing.places()
        discount = self.layout.discount
        counts, _ = unpack(responses["counts"], np.int64)
        codes, _ = unpack(responses["codes"], np.uint8)
        counts = np.repeat(counts, np.diff(outgoing.head_bounds))[positions]
        codes = codes.reshape(-1, len(frequent_hits), 2).take(positions, axis=0)
        # A shard has partial or no data for a frequent context, so use the global statistics.
        totals = counts.copy()
        for level, (frequent_rows, context_idx) in enumerate(frequent_hits):
            total = self.frequent.counts[context_idx]
            codes[frequent_rows, level, 0] = quantise(
                discount * self.frequent.continuations[context_idx] / total
            )
            if level:
                codes[frequent_rows, level - 1, 1] = quantise(
                    (total - discount) / totals[frequent_rows]
                )
            else:
                counts[frequent_rows] = total
            totals[frequent_rows] = total
        return ngrams, counts, codes

    def _interpolate(
        self, ngrams: NgramBatch, counts: np.ndarray, codes: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the ``SCORES_SCHEMA`` columns, interpolating each order with the next lower order."""
        discount = self.layout.discount
        base_probability = (counts + 0.5) / (self.tokens + 0.5 * (self.words + 1))
        smoothed_counts = np.maximum(counts - discount, 0) + discount * self.words / (
            self.words + 1
        )
        probability = (
            smoothed_counts / self.tokens if self.tokens else base_probability.copy()
        )
        for level, (backoff_codes, probability_codes) in enumerate(
            codes.transpose(1, 2, 0)
        ):
            starts = np.flatnonzero(ngrams.tails[:, level])
            lower_order = (
                PROBABILITIES[backoff_codes[starts]] * probability[starts + level + 1]
            )
            probability[starts + level + 1] = (
                PROBABILITIES[probability_codes[starts]] + lower_order
            )

        is_token = ngrams.heads != START
        per_token = (1, counts > 0, np.log10(base_probability), np.log10(probability))
        return [
            np.add.reduceat(1 * is_token * values, ngrams.bounds[:-1])
            for values in per_token
        ]

    def _score_groups(self, rows: DataFrame, num_replicas: int) -> DataFrame:
        """Score each ``group`` of rows by querying the shards, each served by ``num_replicas`` tasks."""
        spark = rows.sparkSession
        folder = self.folder
        order = self.layout.order
        model_bc = broadcast_by_value(spark, self)
        num_tasks = task_count(spark)
        request_ddl = f"asker int, {MESSAGE_SCHEMA}"
        request_schema, response_schema = map(
            arrow.arrow_schema, (request_ddl, RESPONSE_SCHEMA)
        )
        scores_schema = arrow.arrow_schema(SCORES_SCHEMA)

        def build_requests(key: tuple, group: pa.Table) -> pa.Table:
            arrow.enable_memory_reuse()
            messages = model_bc.value._ask(group.sort_by("text")["text"])[2].messages()
            return _to_arrow_table(
                [pa.repeat(key[0], len(messages[0])), *messages], request_schema
            )

        def query_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
            if not len(requests):
                return response_schema.empty_table()
            incoming = IncomingNgrams(requests, order)
            trie = _open_shard(shard, folder)
            counts, codes = trie.walk(incoming.heads, incoming.repeats, incoming.tails)
            key_columns = [
                requests[name].combine_chunks() for name in ("asker", "shard")
            ]
            result_columns = [
                pack_lists(counts, incoming.head_bounds),
                pack_lists(codes, incoming.bounds),
            ]
            return _to_arrow_table(key_columns + result_columns, response_schema)

        def score_group(group: pa.Table, responses: pa.Table) -> pa.Table:
            group = group.sort_by("text")
            model = model_bc.value
            scores = model._interpolate(
                *model._receive(group["text"], responses.sort_by("shard"))
            )
            return _to_arrow_table(scores, scores_schema).add_column(
                0, "doc_id", group["doc_id"]
            )

        def group_by_replica(df: DataFrame):
            replica_id = F.col("shard") * num_replicas + F.col("asker") % num_replicas
            return group_round_robin(
                df.withColumn("server", replica_id), "server", num_tasks
            )

        groups = group_round_robin(rows, "group", num_tasks)
        shards = spark.read.schema(SHARD_SCHEMA).parquet(f"{folder}/shards")
        replica_idx = F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(
            "asker"
        )
        shards = shards.select("shard", "file", "image", replica_idx)
        requests = group_by_replica(groups.applyInArrow(build_requests, request_ddl))
        responses = requests.cogroup(group_by_replica(shards)).applyInArrow(
            query_shard, RESPONSE_SCHEMA
        )
        output_schema = StructType(
            [rows.schema["doc_id"], *StructType.fromDDL(SCORES_SCHEMA)]
        ).toNullable()
        return groups.cogroup(
            group_round_robin(responses, "asker", num_tasks)
        ).applyInArrow(score_group, output_schema)

    def score(self, docs: DataFrame, passes: int = 3) -> DataFrame:
        """Compute the log10 probability of each ``text``: its words followed by an end-of-text token.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score``
        (unigram with add-0.5 smoothing) and ``score`` (full model). All out-of-vocabulary words share
        one probability. The corpus is scored in ``passes`` batches to limit shuffle file size.

        Null text is treated as empty and contains only the end-of-text token. Long text is never
        truncated. Null ids and duplicate rows are preserved, other columns are ignored, and empty
        input returns an empty result.
        """
        rows = docs.select("doc_id", text_bytes())
        bytes_per_pass = (
            rows.agg(F.sum(F.length("text") + 16)).first()[0] or 0
        ) / passes
        num_groups = _round_up_partitions(
            bytes_per_pass / SLICE_BYTES, rows.sparkSession
        )
        bucket = F.pmod(F.xxhash64("doc_id", "text"), num_groups * passes)
        rows = rows.withColumn("group", (bucket % num_groups).cast("int"))
        batches = (
            rows.filter(F.floor(bucket / num_groups) == i) for i in range(passes)
        )
        num_replicas = math.ceil(num_groups / self.layout.shards)
        return reduce(
            DataFrame.union,
            (checkpoint(self._score_groups(batch, num_replicas)) for batch in batches),
        )
