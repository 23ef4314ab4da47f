"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

from hashlib import sha256
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession


def hash_input_paths(df: DataFrame) -> str:
    """Return a hash of the DataFrame's input file paths without opening any files."""
    # Fetch the paths as a single string, since every JVM call is a socket round trip.
    to_string = getattr(
        df.sparkSession._jvm, "org.apache.commons.lang3.ArrayUtils"
    ).toString
    paths = to_string(df._jdf.inputFiles())[1:-1].split(",")
    return sha256(",".join(sorted(paths)).encode()).hexdigest()


class Directory:
    """A directory accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._path_class = self._java("org.apache.hadoop.fs.Path")
        self._root = self._path_class(self.path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path; the catalog resolves relative paths differently."""
        return self._system.makeQualified(self._root).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._root)

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it doesn't exist."""
        statuses = self._system.listStatus(self._root) if self.exists() else []
        if not statuses:
            return []
        # Fetch the paths as one string, "{a,b,c}", since every JVM call is a socket round trip.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return f",{listing[1:-1]}".split(f",{paths[0].getParent().toString()}/")[1:]

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_path = self._child(f".{name}.draft")
        dest_path = self._child(name)
        if self._system.exists(dest_path):
            raise FileExistsError(f"{self.path}/{name}")
        stream = self._system.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, dest_path):
            raise OSError(f"Could not create {self.path}/{name}")

    def move_files(self, target: Directory, depth: int, subdir: str = "") -> list[str]:
        """Move the data files `depth` directories deep to the same relative paths in `target`.

        Returns those directories as relative paths, including any emptied by an earlier call.
        """
        leaf_dirs = [] if depth else [subdir.rstrip("/")]
        for status in self._system.listStatus(self._child(subdir)):
            source = status.getPath()
            name = source.getName()
            if depth:
                if status.isDirectory():
                    leaf_dirs += self.move_files(target, depth - 1, f"{subdir}{name}/")
            elif not name.startswith(("_", ".")):
                dest = target._child(subdir + name)
                self._system.mkdirs(dest.getParent())
                # Where rename is copy-and-delete, an interrupted move may have left both copies.
                if not self._system.exists(dest) and not self._system.rename(
                    source, dest
                ):
                    raise OSError(f"Could not create {target.path}/{subdir}{name}")
        return leaf_dirs

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self._jvm, class_name)

    def _child(self, name: str) -> JavaObject:
        return self._path_class(f"{self.path}/{name}")


class OwnedDirectory(Directory):
    """A uniquely named directory created by this process. Only these are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}_{uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")
        self._system.mkdirs(self._root)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._root, True)
        self._system.cancelDeleteOnExit(self._root)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._system.deleteOnExit(self._root)
