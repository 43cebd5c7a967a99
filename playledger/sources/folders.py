"""File system operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Callable
from contextlib import closing
from functools import cached_property
from typing import Self

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A path on any file system accessible to Spark."""

    def __init__(
        self, spark: SparkSession, path: str, parent: "Folder | None" = None
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._parent = parent

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}", self)

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    def _java(self, name: str) -> JavaClass:
        return getattr(self.spark._jvm, name)

    @cached_property
    def _file_system(self) -> JavaObject:
        if self._parent:
            return self._parent._file_system
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._file_system.isFile(self._hadoop_path)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._file_system.mkdirs(self._hadoop_path)

    def write_text(self, name: str, text: str = "") -> None:
        """Create a small text file in the folder. Fails if the file exists."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small binary file in the folder. Fails if the file exists."""
        with closing(
            self._file_system.create((self / name)._hadoop_path, False)
        ) as stream:
            stream.write(content)

    def write_once(self, name: str, text_factory: Callable[[], str]) -> str:
        """Create the folder with one small file if absent, and return that file's contents."""
        if not self.exists():
            with ManagedFolder(self._parent, "_staging") as staging:
                staging.write_text(name, content := text_factory())
                if staging.publish_as(self):
                    return content
        return self.read_text(name)

    def update_text(self, name: str, text: str) -> None:
        """Atomically overwrite a small file, so readers see either the old or the new text."""
        with ManagedFolder(self, "_staging") as staging:
            staging.write_text(name, text)
            source = (staging / name)._hadoop_path
            target = (self / name)._hadoop_path
            uri = self._file_system.getUri()
            if uri.getScheme() != "file":
                rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
                options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
                options[0] = rename_enum.OVERWRITE
                context_class = self._java("org.apache.hadoop.fs.FileContext")
                context = context_class.getFileContext(uri, self._file_system.getConf())
                context.rename(source, target, options)
            elif not self._file_system.getRaw().rename(source, target):
                raise OSError(f"Cannot write {self.path}/{name}")

    def read_text(self, name: str) -> str:
        """Read a small text file from the folder."""
        with closing(self._file_system.open((self / name)._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def names(self) -> list[str]:
        """List the folder's entry names, fetched in bulk; empty if the folder is missing."""
        entries = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else []
        )
        if not entries:
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        joined_paths = self._java("org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )[1:-1]
        return f",{joined_paths}".split(f",{paths[0].getParent()}/")[1:]

    def glob(self, pattern: str) -> list[list[str]]:
        """Return the entries matching ``pattern`` as path components relative to this folder."""
        depth = pattern.count("/") + 1
        matches = self._file_system.globStatus((self / pattern)._hadoop_path) or []
        return sorted(
            match.getPath().toString().split("/")[-depth:] for match in matches
        )


class ManagedFolder(Folder):
    """A folder with a unique random name. These are the only folders this library deletes."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        self._name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self._name}", parent)
        self._published: Folder | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._file_system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the Spark application ends."""
        self.create()
        self._file_system.deleteOnExit(self._hadoop_path)

    def publish_as(self, target: Folder) -> bool:
        """Rename the folder to ``target``. Return ``False`` if the target already exists."""
        if target.exists():
            return False
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            if target.exists():
                return False
            raise OSError(f"Cannot rename {self.path} to {target.path}")
        # If the target is created between the check and the rename, Hadoop nests the folder in it.
        nested_folder = target / self._name
        if nested_folder.exists():
            self._file_system.rename(nested_folder._hadoop_path, self._hadoop_path)
            return False
        self._published = target
        return True

    def withdraw(self) -> None:
        """Delete the folder published by ``publish_as``, if any."""
        if self._published:
            self._file_system.delete(self._published._hadoop_path, True)
            self._published = None
