"""Folder operations and atomic publishing on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aislewise.errors import AislewiseError, MissingDataError, WriteConflictError


class Folder:
    """A Hadoop file system path. Output is written to a hidden staging folder and renamed into place.

    Readers therefore never see a partial write, provided the file system supports atomic renames.
    Structured Streaming has the same requirement for its checkpoint location.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._made_here = False

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    @property
    def parent(self) -> Folder:
        return Folder(
            self.spark,
            f"{self._files.makeQualified(self._location).getParent().toString()}/.",
        )

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def require(self, description: str) -> Folder:
        """Return this path, or raise if it does not exist. ``description`` identifies it in the error message."""
        if not self.exists():
            raise MissingDataError(f"{description} is missing: {self.path}")
        return self

    def create(self) -> Folder:
        self._files.mkdirs(self._location)
        return self

    def temporary_child(self, prefix: str = "") -> Folder:
        """Create a uniquely named subfolder and register it for deletion when the application exits."""
        child = (self / f"{prefix}{uuid.uuid4().hex}").create()
        child._made_here = True
        self._files.deleteOnExit(child._location)
        return child

    def _entries(self, prefix: str):
        return self._files.globStatus((self / f"{prefix}*")._location) or []

    def names(self, prefix: str) -> list[str]:
        """Return the sorted names of the entries that start with ``prefix``."""
        return sorted(entry.getPath().getName() for entry in self._entries(prefix))

    def last(self, prefix: str) -> Folder | None:
        """Return the last entry in :meth:`names` order, if any, without fetching the other names."""
        entries = self._entries(prefix)
        return self / entries[-1].getPath().getName() if entries else None

    def count(self, prefix: str) -> int:
        """Count the entries that start with ``prefix`` without fetching their names."""
        return len(self._entries(prefix))

    def read_json(self, name: str) -> dict:
        stream = self._files.open((self / name).require(name)._location)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, value: dict) -> None:
        stream = self._files.create((self / name)._location, False)
        try:
            stream.write(json.dumps(value, indent=1).encode())
        finally:
            stream.close()

    def read_rows(self, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path)

    def write_rows(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        df.write.partitionBy(*partition_by).parquet(self.path)

    @contextmanager
    def draft(self) -> Iterator[Folder]:
        """Yield a new staging subfolder that is hidden from readers. It is deleted on exit unless it was published."""
        staging = (self / "_drafts").temporary_child()
        try:
            yield staging
        finally:
            staging.discard()

    def publish_as(self, target: Folder) -> Folder:
        """Rename this staging folder to ``target``, which must not exist yet."""
        renamed = not target.exists() and self._files.rename(
            self._location, target._location
        )
        # If a concurrent writer created the target first, the rename nests this folder inside it. Roll that back.
        if renamed and (target / self.name).exists():
            self._files.rename((target / self.name)._location, self._location)
            renamed = False
        if not renamed:
            raise WriteConflictError(f"{target.path} was written by someone else")
        target._made_here = self._made_here
        return target

    def discard(self) -> None:
        """Delete a staging or scratch folder created by this run. Raises for any other folder."""
        if not self._made_here:
            raise AislewiseError(f"{self.path} was not made by this run")
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)
