"""Versioned storage in numbered folders, where the highest number is the current version."""

from collections import deque
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from aislewise.errors import MissingDataError
from aislewise.functions.times import utc_now
from aislewise.sources.folders import Folder

METADATA_FILE = "_notes.json"
# How long superseded files are retained so that in-flight reads can finish.
RETENTION = timedelta(hours=6)

_VERSION_DIGITS = 10


def get_version_number(version: Folder | None) -> int:
    """Return the 1-based version number, or 0 if ``version`` is None."""
    return int(version.name[-_VERSION_DIGITS:]) if version else 0


class VersionStore:
    """A sequence of version folders, immutable once published. A failed write leaves the current version unchanged.

    A long-running writer deletes its own versions once they have been superseded for ``retention``; None disables
    this cleanup. Versions from earlier runs are not deleted.
    """

    def __init__(
        self, folder: Folder, retention: timedelta | None = RETENTION, prefix: str = "v"
    ):
        self.folder = folder
        self._retention = retention
        self._prefix = prefix
        self._published_here: deque[tuple[Folder, datetime]] = deque()

    def numbered(self, number: int) -> Folder:
        return self.folder / f"{self._prefix}{number:0{_VERSION_DIGITS}d}"

    def numbers(self) -> list[int]:
        return [
            int(name[-_VERSION_DIGITS:]) for name in self.folder.names(self._prefix)
        ]

    def latest(self) -> Folder | None:
        return self.folder.last(self._prefix)

    def current(self) -> Folder:
        version = self.latest()
        if version is None:
            raise MissingDataError(f"nothing is stored in {self.folder.path}")
        return version

    def draft(self) -> AbstractContextManager[Folder]:
        return self.folder.draft()

    def publish(self, staging_dir: Folder, after: Folder | None) -> Folder:
        """Commit ``staging_dir`` as the version following ``after``. Fails if another writer has superseded ``after``."""
        version = staging_dir.publish_as(self.numbered(get_version_number(after) + 1))
        if self._retention is not None:
            self._published_here.append((version, utc_now()))
            while (
                len(self._published_here) > 1
                and self._published_here[1][1] <= utc_now() - self._retention
            ):
                self._published_here.popleft()[0].discard()
        return version

    @contextmanager
    def next_version(self) -> Iterator[Folder]:
        """Yield a staging folder and publish it as the current version if the block exits without an error."""
        previous_version = self.latest()
        with self.draft() as staging_dir:
            yield staging_dir
            self.publish(staging_dir, after=previous_version)

    def notes(self) -> dict:
        """Return the current version's metadata, or an empty dict if no version exists."""
        version = self.latest()
        return version.read_json(METADATA_FILE) if version else {}

    def publish_notes(self, metadata: dict) -> None:
        """Publish a metadata-only version."""
        with self.next_version() as staging_dir:
            staging_dir.write_json(METADATA_FILE, metadata)


def read_version(version: Folder) -> DataFrame:
    """Read a version using the schema stored in its metadata."""
    return version.read_rows(
        StructType.fromJson(version.read_json(METADATA_FILE)["schema"])
    )


def write_version(staging_dir: Folder, rows: DataFrame) -> dict:
    """Write the rows of a version and return the metadata that :func:`read_version` needs."""
    rows.write.mode("append").parquet(staging_dir.path)
    return {"schema": rows.schema.jsonValue()}


class Snapshot:
    """A small table that is fully replaced on each write, such as a dashboard panel."""

    def __init__(self, folder: Folder, retention: timedelta = RETENTION):
        self._versions = VersionStore(folder, retention)

    def exists(self) -> bool:
        return self._versions.latest() is not None

    def read(self) -> DataFrame:
        return read_version(self._versions.current())

    def notes(self) -> dict:
        """Return the current snapshot's metadata, or an empty dict before the first write."""
        return self._versions.notes()

    def replace(
        self, rows: DataFrame, batch: str | None = None, **metadata: object
    ) -> None:
        """Publish a new snapshot, which may be derived from the current one. Retrying the last ``batch`` is a no-op."""
        if batch and self.notes().get("batch") == batch:
            return
        with self._versions.next_version() as staging_dir:
            staging_dir.write_json(
                METADATA_FILE,
                {**write_version(staging_dir, rows), "batch": batch, **metadata},
            )
