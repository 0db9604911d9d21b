"""Path utilities for any file system Spark can write to, and safe replacement of outputs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

# Spark's readers ignore names that start with an underscore.
STAGING_DIR = "_incoming"
BACKUP_DIR = "_replaced"
SUCCESS_MARKER = "_SUCCESS"


class HadoopPath:
    """A path resolved with the session's Hadoop configuration. Deletion is not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self}/{name}")

    def split(self) -> tuple[HadoopPath, str]:
        """Return the parent directory and the base name."""
        path = self._files.makeQualified(self._path)
        return HadoopPath(self._spark, path.getParent().toString()), path.getName()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it doesn't exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return [entry.getPath().getName() for entry in entries]

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._files.getContentSummary(self._path).getLength()

    def qualified(self) -> str:
        """Return the fully qualified path, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    def write_text(self, text: str) -> None:
        """Atomically create a small text file by writing and renaming a temporary file."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}")
        with closing(self._files.create(temp_path)) as stream:
            stream.write(text.encode())
        if not self._files.rename(temp_path, self._path):
            raise OSError(f"cannot write {self}")

    def read_text(self) -> str:
        """Return the contents of a small text file."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def move_into(self, target: HadoopPath) -> None:
        """Move this path into the directory ``target``, keeping its name."""
        self._files.mkdirs(target._path)
        if not self._files.rename(self._path, (target / self._path.getName())._path):
            raise OSError(f"cannot move {self} into {target}")


@contextmanager
def replacing_within(folder: HadoopPath) -> Iterator[HadoopPath]:
    """Yield a staging directory whose subdirectories are moved into ``folder`` on success.

    Existing directories with the same names are backed up under ``_replaced`` until their owner
    expires them. A failed write leaves them in place.
    """
    run_id = uuid.uuid4().hex
    staging_dir = folder / STAGING_DIR / run_id
    yield staging_dir
    for name in staging_dir.names():
        if name != SUCCESS_MARKER:
            if (folder / name).exists():
                (folder / name).move_into(folder / BACKUP_DIR / run_id)
            (staging_dir / name).move_into(folder)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield ``path`` if it doesn't exist, otherwise a staging path that replaces it on success."""
    if not HadoopPath(spark, path).exists():
        yield path
        return
    parent, name = HadoopPath(spark, path).split()
    with replacing_within(parent) as staging_dir:
        yield str(staging_dir / name)
