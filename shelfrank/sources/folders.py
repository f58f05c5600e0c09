"""File system operations missing from the DataFrame API, for any Hadoop URI (HDFS, object stores, local)."""

from collections.abc import Collection
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path`` as Spark reports it: absolute, with its file system scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding those Spark treats as hidden, or ``[]`` if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM, since fetching them individually takes several Py4J calls each.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = (
        _get_java_class(spark, "scala.collection.immutable.ArraySeq")
        .unsafeWrapArray(paths)
        .mkString("\n")
    )
    names = (path.rpartition("/")[2] for path in listing.split("\n") if path)
    return sorted(name for name in names if not name.startswith((".", "_")))


def create(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist."""
    fs, source_path = _resolve_path(spark, source)
    if exists(spark, target):
        raise FileExistsError(target)
    if not fs.rename(source_path, _resolve_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def read_line(spark: SparkSession, path: str) -> str:
    """Read the first line of a small text file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream_reader = _get_java_class(spark, "java.io.InputStreamReader")(
        fs.open(hadoop_path), "UTF-8"
    )
    reader = _get_java_class(spark, "java.io.BufferedReader")(stream_reader)
    try:
        return reader.readLine()
    finally:
        reader.close()


def write_line(spark: SparkSession, path: str, line: str) -> None:
    """Write a single-line text file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(f"{line}\n".encode())
    finally:
        stream.close()


class FolderManager:
    """Allocates and tracks unique folder paths. All folder deletion in the library goes through this class."""

    def __init__(self) -> None:
        self._made: set[str] = set()

    def new(self, parent: str, prefix: str) -> str:
        """Allocate a unique path under ``parent``."""
        folder = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._made.add(folder)
        return folder

    def subdivide(self, folder: str, names: Collection[str]) -> None:
        """Track the named entries of a managed folder so they can be retained or deleted individually."""
        if folder not in self._made:
            raise ValueError(f"{folder} was not made here")
        self._made.update(f"{folder}/{name}" for name in names)

    def made(self) -> frozenset[str]:
        """Return the tracked paths that have not been deleted."""
        return frozenset(self._made)

    def remove_all(self, spark: SparkSession, keep: Collection[str] = ()) -> None:
        """Delete all folders tracked by this manager, except those in ``keep``."""
        for folder in self._made.difference(keep):
            fs, hadoop_path = _resolve_path(spark, folder)
            fs.delete(hadoop_path, True)
            self._made.discard(folder)


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
