"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import re

from pyspark.sql import SparkSession


def literal_pattern(path: str) -> str:
    """Escape glob characters in ``path``, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[][{}*?,\\]", r"\\\g<0>", path)


class Files:
    """Wrapper around the Hadoop file system for ``location``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        """Return the fully qualified ``path``, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path(pattern)) or []
        ]

    def sizes_below(self, directory: str) -> dict[str, int]:
        """Recursively list file sizes under ``directory``, keyed by relative path."""
        sizes = {}
        for status in self._system.listStatus(self._path(directory)):
            name = status.getPath().getName()
            if status.isDirectory():
                sizes |= {
                    f"{name}/{subpath}": size
                    for subpath, size in self.sizes_below(f"{directory}/{name}").items()
                }
            else:
                sizes[name] = status.getLen()
        return sizes

    def make_folder(self, directory: str) -> None:
        self._system.mkdirs(self._path(directory))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write ``text`` to a new file, failing if the file already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if ``target`` already exists."""
        if not self.exists(target) and self._system.rename(
            self._path(source), self._path(target)
        ):
            return
        raise (
            FileExistsError(target)
            if self.exists(target)
            else OSError(f"could not rename {source} to {target}")
        )

    def remove_folder(self, directory: str) -> None:
        self._system.delete(self._path(directory), True)
