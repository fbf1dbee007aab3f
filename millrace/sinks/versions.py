"""Results that are replaced as a whole: every write makes a new version, and a marker publishes it.

A target folder holds ``version-<name>`` folders and an empty ``_published-<name>``
file for each complete one. Creating that file is the only step that readers
see, so they find the previous version until the new one is whole, and a write
that fails changes nothing. One writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

MARKER = "_published-"


def _open(spark: SparkSession, path: str):
    """The file system of a path, and the path in its terms."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), location


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on whatever storage the path names."""
    files, location = _open(spark, path)
    return files.exists(location)


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest published version, or None if there is none."""
    files, location = _open(spark, path)
    if not files.exists(location):
        return None
    names = [status.getPath().getName() for status in files.listStatus(location)]
    published = [name[len(MARKER):] for name in names if name.startswith(MARKER)]
    return f"{path}/version-{max(published)}" if published else None


def _remove(spark: SparkSession, folder: str) -> None:
    files, location = _open(spark, folder)
    files.delete(location, True)


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """A new folder to fill; it becomes the current version if the block ends without an error.

    After an error the folder is removed and the current version stays.
    """
    before = current_version(spark, path)
    number = int(before.rsplit("-", 2)[1]) + 1 if before else 1
    name = f"{number:012d}-{uuid.uuid4().hex}"
    folder = f"{path}/version-{name}"
    try:
        yield folder
    except BaseException:
        _remove(spark, folder)
        raise
    files, marker = _open(spark, f"{path}/{MARKER}{name}")
    files.create(marker).close()


class Publisher:
    """Publishes to one target again and again and removes its own outdated versions.

    The ``keep`` newest versions stay, so that readers can finish with the one
    they opened. Versions of other runs are never removed.
    """

    def __init__(self, path: str, keep: int = 2):
        self.path, self.keep = path, keep
        self._own: list[str] = []

    def publish(self, spark: SparkSession, write: Callable[[str], object]) -> None:
        """Let ``write`` fill a new version."""
        with new_version(spark, self.path) as folder:
            write(folder)
        self._own.append(folder)
        while len(self._own) > self.keep:
            outdated = self._own.pop(0)
            _remove(spark, f"{self.path}/{MARKER}{outdated.split('/version-')[-1]}")
            _remove(spark, outdated)


def read_published(spark: SparkSession, path: str, fmt: str = "parquet", schema: str | None = None) -> DataFrame:
    """The newest published version of a table."""
    folder = current_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"nothing has been published to {path}")
    reader = spark.read.format(fmt)
    return (reader.schema(schema) if schema else reader).load(folder)
