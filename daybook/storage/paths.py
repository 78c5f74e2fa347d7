"""Paths on any Hadoop-compatible file system, for directory listings and small metadata files."""

from __future__ import annotations

import os
import re
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A location such as ``hdfs://...``, ``s3a://...`` or a mounted directory."""

    def __init__(self, spark: SparkSession, location: Location) -> None:
        self.spark = spark
        self._location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self}/{name}")

    @property
    def parent(self) -> SharedPath:
        return SharedPath(self.spark, self._path.getParent().toString())

    @property
    def absolute(self) -> SharedPath:
        return SharedPath(self.spark, self._files.makeQualified(self._path).toString())

    @property
    def depth(self) -> int:
        """The number of path components below the file system root."""
        return self._files.makeQualified(self._path).depth()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def escaped(self) -> str:
        """Return the location with glob characters escaped, so Spark readers treat it literally."""
        return re.sub(r"[][{}*?\\]", r"\\\g<0>", self._location)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted paths that match the glob pattern, relative to this directory."""
        return sorted(name for name, _ in self._matching(pattern))

    def sizes(self, pattern: str) -> dict[str, int | None]:
        """Map each matching relative path to its size in bytes, or to None for a directory."""
        return {
            name: status.getLen() if status.isFile() else None
            for name, status in self._matching(pattern)
        }

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        self.publish(text.encode())

    def publish(self, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self.parent / f"_draft-{uuid4().hex}"
        stream = self._files.create(temp_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_path.move_to(self)

    def move_to(self, target: SharedPath, replace: bool = False) -> None:
        """Rename to ``target``, raising ``FileExistsError`` if it exists and ``replace`` is false."""
        if replace:
            self._move_over(target)
        elif target.exists() or not self._files.rename(self._path, target._path):
            error_type = FileExistsError if target.exists() else OSError
            raise error_type(f"cannot move {self} to {target}")

    def remove_at_exit(self) -> None:
        """Mark a directory created by this application for deletion on exit."""
        self._files.deleteOnExit(self._path)

    def _move_over(self, target: SharedPath) -> None:
        if self._files.getScheme() == "file":
            # Move the file without its Hadoop checksum file, which would make it unreadable if edited.
            os.replace(self._path.toUri().getPath(), target._path.toUri().getPath())
            return
        rename_enum = self._hadoop("Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop("FileContext").getFileContext(
            self._files.getUri(), self._settings
        )
        context.rename(self._path, target._path, options)

    def _matching(self, pattern: str):
        depth = pattern.count("/") + 1
        for status in (
            self._files.globStatus(self._hadoop("Path")(f"{self.escaped()}/{pattern}"))
            or []
        ):
            yield "/".join(status.getPath().toString().split("/")[-depth:]), status

    def _hadoop(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")

    @property
    def _settings(self):
        return self.spark._jsc.hadoopConfiguration()

    @cached_property
    def _path(self):
        return self._hadoop("Path")(self._location)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self._settings)


Location = str | os.PathLike | SharedPath
