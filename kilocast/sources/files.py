"""File operations missing from the DataFrame API, implemented with the session's Hadoop FileSystem."""

import re
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Matches the entries of a Spark output directory: data files, markers, checksums and partition directories.
SPARK_OUTPUT_GLOB = "{part-*,_*,.*,*=*}"

LISTING_PAGE_SIZE = 100_000


class FileSystemClient:
    """Wrapper around the Hadoop FileSystem for ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_of = self._jvm.org.apache.hadoop.fs.Path
        self._system = self._path_of(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path_of(path))

    def size(self, path: str) -> int:
        """Return the file size in bytes, or 0 if the file does not exist."""
        return (
            self._system.getFileStatus(self._path_of(path)).getLen()
            if self.exists(path)
            else 0
        )

    def read(self, path: str) -> bytes:
        """Read a small file into memory."""
        stream = self._system.open(self._path_of(path))
        try:
            return bytes(self._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
        finally:
            stream.close()

    def write(self, path: str, content: bytes) -> None:
        """Write ``content`` to a file, overwriting it if it exists."""
        stream = self._system.create(self._path_of(path), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish(self, path: str, content: bytes) -> None:
        """Create a file atomically, so readers never see a partial write."""
        self.write(f"{path}.pending", content)
        if self.exists(path) or not self._system.rename(
            self._path_of(f"{path}.pending"), self._path_of(path)
        ):
            raise FileExistsError(f"{path} was created by another writer.")

    def copy(self, source: str, target: str) -> None:
        """Copy a file from this file system to any other."""
        hadoop_conf = self._system.getConf()
        target_path = self._path_of(target)
        file_util = self._jvm.org.apache.hadoop.fs.FileUtil
        file_util.copy(
            self._system,
            self._path_of(source),
            target_path.getFileSystem(hadoop_conf),
            target_path,
            False,
            hadoop_conf,
        )

    def delete(self, path: str) -> None:
        """Recursively delete ``path``. Intended for scratch directories created by this run."""
        self._system.delete(self._path_of(path), True)

    def name_pages(self, directory: str, pattern: str = "*") -> Iterator[list[str]]:
        """Yield pages of sorted entry names in ``directory`` that match a glob pattern, including hidden entries."""
        escaped_dir = re.sub(r"[*?\[\]{}]", r"\\\g<0>", directory)
        if matches := self._system.globStatus(
            self._path_of(f"{escaped_dir}/{pattern}")
        ):
            paths = self._jvm.scala.Predef.genericWrapArray(
                self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(matches)
            )
            for start in range(0, len(matches), LISTING_PAGE_SIZE):
                page = paths.slice(start, start + LISTING_PAGE_SIZE).mkString("\0")
                yield [path.rpartition("/")[2] for path in page.split("\0")]

    def names(self, directory: str, pattern: str) -> list[str]:
        """Flatten ``name_pages`` into one list. Intended for patterns that match few entries."""
        return [name for page in self.name_pages(directory, pattern) for name in page]

    def holds_only(self, path: str, pattern: str) -> bool:
        """Return whether ``path`` is a directory whose entries all match a glob pattern."""
        return sum(map(len, self.name_pages(path, pattern))) == len(
            self._system.listStatus(self._path_of(path))
        )


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, or raise ``FileExistsError`` if ``path`` contains anything but Spark output."""
    fs = FileSystemClient(df.sparkSession, path)
    if fs.exists(path) and not fs.holds_only(path, SPARK_OUTPUT_GLOB):
        raise FileExistsError(f"{path} holds something other than an earlier output.")
    return df.write.mode("overwrite")


def run_once(
    spark: SparkSession, marker_path: str, action: Callable[[], object]
) -> None:
    """Run ``action`` and write a success marker at ``marker_path``, unless the marker already exists."""
    fs = FileSystemClient(spark, marker_path)
    if not fs.exists(marker_path):
        action()
        fs.write(marker_path, b"")
