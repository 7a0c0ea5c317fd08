"""Scratch space on shared storage, and file system operations missing from the DataFrame API."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_MAX_CONCURRENT_FILES = 16

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


class Location:
    """A path on any file system supported by the cluster's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._context = spark.sparkContext
        self._hadoop = self._context._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._files = self._path.getFileSystem(self._context._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def matching(self, pattern: str) -> list[str]:
        """Return the paths in this folder whose names match a glob pattern."""
        statuses = self._files.listStatus(self._path, self._hadoop.GlobFilter(pattern))
        return [status.getPath().toString() for status in statuses]

    def touch(self) -> None:
        """Create an empty marker file."""
        self._files.createNewFile(self._path)

    def move_onto(self, target: str) -> None:
        """Rename this file over ``target``, so that readers see the old file or the new one."""
        options = self._context._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        file_context = self._hadoop.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        file_context.rename(self._path, self._hadoop.Path(target), options)


class TemporaryFolder(Location):
    """A new, uniquely named folder, deleted when its ``with`` block or the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info: object) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


def first_lines(spark: SparkSession, uris: Sequence[str]) -> list[str]:
    """Return the first non-blank line of each text file. Files may be compressed."""
    jvm = spark._jvm
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    codec_factory = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        hadoop_conf
    )
    path_cls = jvm.org.apache.hadoop.fs.Path
    uri_cls = jvm.java.net.URI
    buffered_reader_cls = jvm.java.io.BufferedReader
    stream_reader_cls = jvm.java.io.InputStreamReader

    def read_first_line(uri: str) -> str:
        path = path_cls(uri_cls(uri))
        stream = path.getFileSystem(hadoop_conf).open(path)
        codec = codec_factory.getCodec(path)
        decompressed = stream if codec is None else codec.createInputStream(stream)
        with closing(
            buffered_reader_cls(stream_reader_cls(decompressed, "UTF-8"))
        ) as reader:
            return next(
                (line for line in iter(reader.readLine, None) if line.strip()), ""
            )

    with ThreadPoolExecutor(_MAX_CONCURRENT_FILES) as pool:
        return list(pool.map(read_first_line, uris))


def shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a local session, whose executors share this machine's disk, may leave it unset.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder on shared storage, deleted when the current scope or application exits."""
    folder = TemporaryFolder(spark, shared_root(spark), f"hooptrace-{label}")
    scope = _scope.get()
    return scope.enter_context(folder) if scope else folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits.

    Long-running applications need this. DataFrames created in the block must not be used after it.
    """
    with ExitStack() as stack:
        stack.callback(_scope.reset, _scope.set(stack))
        yield


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path for table ``name`` in ``folder``, checking it contains no unrelated files."""
    if not re.fullmatch(r"\w+", name):
        raise ValueError(f"{name!r} is not a table name")
    path = f"{folder}/{name}"
    if not all(
        re.match(r"part-|[_.]|\w+=", entry) for entry in Location(spark, path).names()
    ):
        raise FileExistsError(f"{path} holds something other than a table")
    return path


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``rows`` as the Parquet table ``name`` in ``folder`` and read it back.

    Overwrites any existing table with the same name. The rest of the folder is unchanged.
    """
    path = table_path(rows.sparkSession, folder, name)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in scratch space for reuse by multiple downstream steps.

    Unlike a cache, the written table truncates the lineage, survives executor loss, and gives
    the optimizer accurate size statistics.
    """
    return write_table(rows, scratch_folder(rows.sparkSession, "stage"), "rows")
