"""Directory operations on the Hadoop file system that Spark resolves for a path."""

import re
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

from meterlake.session import unique_name


class ManagedFolder:
    """A uniquely named directory created by this run. The library deletes no other directories."""

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str, hidden: bool = False
    ):
        self._spark = spark
        self._parent = parent
        self._name = unique_name(prefix)
        self.path = f"{parent}/{'_' if hidden else ''}{self._name}"
        self._file_system, self._handle = _resolve(spark, self.path)
        self._file_system.mkdirs(self._handle)

    def reveal(self) -> str:
        """Publish a hidden directory to readers of its parent in one rename; return its new path."""
        visible_path = f"{self._parent}/{self._name}"
        self._move(self.path, visible_path)
        return visible_path

    def hand_over(self, destinations: Mapping[str, str]) -> None:
        """Move files from this directory to the given paths, rolling back all moves on error."""
        with ExitStack() as rollback:
            for name, destination in destinations.items():
                self._file_system.mkdirs(
                    _resolve(self._spark, destination)[1].getParent()
                )
                self._move(f"{self.path}/{name}", destination)
                rollback.callback(self._move, destination, f"{self.path}/{name}")
            rollback.pop_all()

    @contextmanager
    def removed_on_error(self) -> Iterator[None]:
        """Delete the directory if the `with` block raises an exception."""
        try:
            yield
        except Exception:
            self.remove()
            raise

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._handle, True)

    def remove_at_exit(self) -> None:
        """Delete the directory on application exit, since lazy DataFrames may read it until then."""
        self._file_system.deleteOnExit(self._handle)

    def add_file(self, name: str, content: bytes) -> str:
        """Write a small file to the directory and return its path."""
        path = f"{self.path}/{name}"
        stream = self._file_system.create(_resolve(self._spark, path)[1], False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return path

    def _move(self, source: str, destination: str) -> None:
        hadoop_paths = (
            _resolve(self._spark, path)[1] for path in (source, destination)
        )
        if not self._file_system.rename(*hadoop_paths):
            raise OSError(f"could not rename {source}")


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Make `path` absolute so the catalog does not resolve it against its own directory."""
    fs, hadoop_path = _resolve(spark, path)
    return (
        path if hadoop_path.isAbsolute() else fs.makeQualified(hadoop_path).toString()
    )


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, for code unaware of Spark's default file system."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the paths under `base_dir` that match the glob `pattern`, relative to `base_dir`."""
    escaped_dir = re.sub(r"[][*?{}\\]", r"\\\g<0>", base_dir)
    fs, hadoop_path = _resolve(spark, f"{escaped_dir}/{pattern}")
    depth = pattern.count("/") + 1
    paths = (status.getPath().toString() for status in fs.globStatus(hadoop_path) or [])
    return ["/".join(path.split("/")[-depth:]) for path in paths]


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
