"""Versioned Parquet tables that use immutable files for safe updates."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, takewhile

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from gradframe.arrow import dataframe_from_rows
from gradframe.operators.increments import find_compaction_start, get_latest_records
from gradframe.runtime import fits_broadcast, no_broadcast, pin
from gradframe.sources.files import literal_path
from gradframe.sources.folders import SUCCESS_MARKER, HadoopPath

TOMBSTONE_COLUMN = "_deleted"
# Up to this many keys are pushed down to the Parquet reader for data skipping.
MAX_PUSHDOWN_KEYS = 256
# Larger key sets are pushed down as at most this many ranges.
MAX_PUSHDOWN_RANGES = 32


def covering_ranges(keys: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Return at most ``limit`` inclusive ranges that cover all ``keys`` as tightly as possible."""
    keys = np.unique(keys.astype(np.int64))
    # Use unsigned integers so that even the gap between the int64 extremes doesn't overflow.
    gaps = np.diff(keys.view(np.uint64))
    widest_gap_indices = np.argsort(gaps, kind="stable")[::-1][: limit - 1]
    groups = np.split(
        keys, np.sort(widest_gap_indices[gaps[widest_gap_indices] > 1]) + 1
    )
    return [(int(group[0]), int(group[-1])) for group in groups if len(group)]


def _build_pushdown_filter(keys: DataFrame, key_col: str) -> Column:
    """Build a Parquet pushdown filter matching all ``keys``, which must be broadcastable."""
    if not isinstance(keys.schema[key_col].dataType, IntegralType):
        return F.lit(True)
    values = keys.select(key_col).toArrow()[key_col].drop_null().to_numpy()
    ranges = covering_ranges(values, MAX_PUSHDOWN_RANGES)
    predicates = (
        f"`{key_col}` >= {low} AND `{key_col}` <= {high}" for low, high in ranges
    )
    return F.expr(" OR ".join(predicates) or "false")


@dataclass(frozen=True)
class _VersionStore:
    """Numbered versions, one per directory. A version is committed once it contains ``marker``."""

    spark: SparkSession
    path: str
    schema: str

    marker = SUCCESS_MARKER

    def _complete(self, before: int | None = None) -> Iterator[tuple[int, str]]:
        """Yield committed versions and their directories, newest first, checking markers lazily."""
        root = HadoopPath(self.spark, self.path)
        for name in sorted(root.names(), reverse=True):
            match = re.fullmatch(r"v(\d+)-\w+", name)
            if match and (before is None or int(match[1]) < before):
                if (root / f"{name}/{self.marker}").exists():
                    yield int(match[1]), name

    def _read(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{literal_path(self.path)}/{folder}" for folder in folders]
        if not paths:
            return dataframe_from_rows(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _new_folder(self, version: int | None) -> str:
        if version is None:
            latest = self.latest_version()
            version = 0 if latest is None else latest + 1
        return f"v{version:010d}-{uuid.uuid4().hex}"

    def latest_version(self) -> int | None:
        """Return the latest committed version number, or None if there is none."""
        return next((version for version, _ in self._complete()), None)


class SnapshotTable(_VersionStore):
    """A table written as full snapshots, where the highest committed version is current.

    A snapshot is committed once Spark writes its success marker, so an interrupted write leaves
    the previous version readable. Old snapshots are retained until their owner expires them.
    """

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, optionally below version ``before``; empty if there is none."""
        return self._read(folder for _, folder in islice(self._complete(before), 1))

    def read_all(self, before: int | None = None, since: int = 0) -> DataFrame:
        """Read each version in ``[since, before)`` once, for tables with incremental versions."""
        versions = takewhile(lambda entry: entry[0] >= since, self._complete(before))
        return self._read(dict(versions).values())

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Write ``df`` as the given version, defaulting to the next one."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(f"{self.path}/{self._new_folder(version)}")


@dataclass(frozen=True)
class KeyedTable(_VersionStore):
    """A merge-on-read table with one row per ``key``, where an upsert appends only its changes.

    A version is a manifest of increments, oldest first, each sorted by key. The manifest is written
    last, so an interrupted write leaves the previous version readable. When increments of similar
    size accumulate, an upsert compacts them together with its own changes.
    """

    key: Sequence[str]

    marker = "_increments.json"

    def _manifest(self, before: int | None) -> dict[str, int]:
        """Load the manifest, which maps each increment's directory to its row count."""
        for _, folder in self._complete(before):
            return json.loads(
                HadoopPath(
                    self.spark, f"{self.path}/{folder}/{self.marker}"
                ).read_text()
            )
        return {}

    def _increment(self, folder: str) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, {TOMBSTONE_COLUMN} boolean")
        return reader.parquet(f"{literal_path(self.path)}/{folder}")

    def _latest_of(self, increments: Sequence[DataFrame], near: DataFrame) -> DataFrame:
        keys = pin(near.select(*self.key).distinct())
        if len(key_rows := keys.take(MAX_PUSHDOWN_KEYS + 1)) <= MAX_PUSHDOWN_KEYS:
            key_filter = F.col(self.key[0]).isin([key[0] for key in key_rows])
        elif fits_broadcast(keys):
            key_filter = _build_pushdown_filter(keys, self.key[0])
        else:
            return get_latest_records(increments, self.key, no_broadcast(keys))
        return get_latest_records(
            [df.filter(key_filter) for df in increments], self.key, F.broadcast(keys)
        )

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest version below ``before``, restricted to the keys in ``near`` if given."""
        empty_df = self._read([])
        increments = list(map(self._increment, self._manifest(before)))
        if not increments:
            return empty_df
        if near is not None:
            df = self._latest_of(increments, near)
        elif len(increments) > 1:
            df = upsert(
                increments[0], get_latest_records(increments[1:], self.key), self.key
            )
        else:
            [df] = increments
        return df.filter(~F.col(TOMBSTONE_COLUMN)).select(empty_df.columns)

    def upsert(
        self, changes: DataFrame, version: int | None = None, keep: str = "true"
    ) -> None:
        """Upsert ``changes`` on top of the latest version below ``version``.

        A row that fails the ``keep`` predicate deletes its key. ``changes`` must have unique keys.
        It is evaluated several times, so pin it first if it is expensive to compute.
        """
        manifest, folder = self._manifest(version), self._new_folder(version)
        if row_count := changes.count():
            compaction_start = find_compaction_start([*manifest.values(), row_count])
            retained = list(manifest)[:compaction_start]
            to_compact = list(manifest)[compaction_start:]
            df = changes.to(self._read([]).schema)
            df = df.withColumn(TOMBSTONE_COLUMN, F.expr(f"({keep}) IS NOT TRUE"))
            df = get_latest_records([*map(self._increment, to_compact), df], self.key)
            df = df if retained else df.filter(~F.col(TOMBSTONE_COLUMN))
            df.orderBy(*self.key).write.parquet(f"{self.path}/{folder}")
            row_count = (
                row_count
                if retained and not to_compact
                else self._increment(folder).count()
            )
            manifest = {
                **{name: manifest[name] for name in retained},
                folder: row_count,
            }
        HadoopPath(self.spark, f"{self.path}/{folder}/{self.marker}").write_text(
            json.dumps(manifest)
        )


def upsert(table: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge ``changes`` into ``table`` by ``key``, replacing matched rows and inserting new ones."""
    return table.join(changes, list(key), "left_anti").unionByName(changes)
