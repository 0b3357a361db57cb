"""Directory operations used by sinks, for any file system that Spark supports."""

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory on a Hadoop file system. ``path`` is fully qualified, and entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._files.makeQualified(hadoop_path).toString()

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def is_file(self, name: str = "") -> bool:
        return self._files.isFile(self._at(name))

    def create(self) -> None:
        self._files.mkdirs(self._at(""))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._at(name))
        )

    def find(self, pattern: str, prefix: str = "") -> Iterator[tuple[str, int]]:
        """Recursively yield the relative path and modification time of directories whose names match ``pattern``.

        Hidden directories are skipped, and matching directories are not searched further.
        """
        for status in self._files.listStatus(self._at(prefix)):
            child_name = status.getPath().getName()
            if status.isDirectory() and not child_name.startswith(("_", ".")):
                if re.fullmatch(pattern, child_name):
                    yield f"{prefix}{child_name}", status.getModificationTime()
                else:
                    yield from self.find(pattern, f"{prefix}{child_name}/")

    def move(self, source: str, target: str) -> None:
        """Rename an entry, creating the target's parent directories. Never overwrite an existing target."""
        if self.exists(target):
            raise FileExistsError(f"{self.path}/{target}")
        self._files.mkdirs(self._at(target).getParent())
        if not self._files.rename(self._at(source), self._at(target)):
            raise OSError(f"could not move {source} to {target} in {self.path}")

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)
