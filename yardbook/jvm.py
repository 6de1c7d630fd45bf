"""Wrappers for Spark and Hadoop APIs that PySpark exposes only through Py4J."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import DataFrame, SparkSession

_FILE_RELATION_NODE = "LogicalRelation"
_WILDCARD = re.compile(r"[\\*?\[\]{}]")
# Object stores where writes are atomic but a rename requires a copy.
_OBJECT_STORES = {"s3", "s3a", "gs", "oss"}


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's estimate of a DataFrame's size in bytes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def scanned_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's source files in bytes."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        node.relation().sizeInBytes()
        for node in nodes
        if node.nodeName() == _FILE_RELATION_NODE
    )


def broadcast_threshold_bytes(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def python_batch_bytes(spark: SparkSession) -> int:
    """Return the byte limit for Arrow batches sent to a Python worker."""
    return spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()


def register_exit_cleanup(spark: SparkSession, temp_dir: str) -> None:
    """Register a temporary directory created by this run for deletion on application exit."""
    file_system, path = _resolve_path(spark, temp_dir)
    file_system.deleteOnExit(path)


class Storage:
    """Wrapper around the Hadoop file system for a directory, whose qualified URI is ``root``.

    Supports any scheme that Spark does; paths without a scheme use the default file system.
    ``mount`` is the directory's local path if it is on a mounted disk, otherwise None.
    """

    def __init__(self, spark: SparkSession, directory: str):
        self._jvm = spark._jvm
        self._gateway = spark._sc._gateway
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._tools = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
        self._files, hadoop_path = _resolve_path(spark, directory)
        self.root: str = self._files.makeQualified(hadoop_path).toString()
        self.mount = (
            self.root.removeprefix("file:") if self.root.startswith("file:") else None
        )
        # Use the raw local file system to avoid writing a hidden checksum file for every file.
        if is_instance_of(
            self._gateway, self._files, "org.apache.hadoop.fs.LocalFileSystem"
        ):
            self._files = self._files.getRaw()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_empty_file(self, path: str) -> bool:
        hadoop_path = self._path(path)
        return (
            self._files.isFile(hadoop_path)
            and not self._files.getFileStatus(hadoop_path).getLen()
        )

    def glob(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to ``directory``."""
        statuses = self._files.globStatus(
            self._path(f"{escape_glob(directory)}/{pattern}")
        )
        if not statuses:
            return []
        # Join the paths in the JVM to avoid one Py4J call per item.
        array_seq = getattr(self._jvm, "scala.collection.immutable.ArraySeq")
        joined = array_seq.unsafeWrapArray(self._tools.stat2Paths(statuses)).mkString(
            "\0"
        )
        depth = len(pattern.split("/"))
        return sorted("/".join(path.split("/")[-depth:]) for path in joined.split("\0"))

    def read_text(self, path: str) -> str:
        with closing(self._files.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def first_line(self, path: str) -> str:
        with closing(self._files.open(self._path(path))) as stream:
            return (stream.readLine() or "").encode("latin-1").decode()

    def write_text(self, path: str, text: str, staging_dir: str) -> None:
        """Atomically write a small file, via ``staging_dir`` unless on an object store."""
        is_object_store = self.root.partition(":")[0] in _OBJECT_STORES
        write_path = path if is_object_store else f"{staging_dir}/{uuid.uuid4().hex}"
        with closing(self._files.create(self._path(write_path), True)) as stream:
            stream.write(text.encode())
        if not is_object_store:
            self.move(write_path, path)

    def move(self, staged_path: str, path: str) -> None:
        """Move a staged file to its final path, overwriting any existing file."""
        source = self._path(staged_path)
        target = self._path(path)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(source, target):
            self._rename_over(source, target)

    def _rename_over(self, source: JavaObject, target: JavaObject) -> None:
        """Rename with overwrite, for file systems like HDFS that reject an existing target."""
        rename_enum = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        self._tools.rename(self._files, source, target, options)

    @contextmanager
    def drafts(self) -> Iterator[str]:
        """Yield a unique staging directory next to ``root`` and delete it recursively on exit."""
        staging_dir = f"{posixpath.dirname(self.root)}/_drafts-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._files.delete(self._path(staging_dir), True)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob pattern."""
    return _WILDCARD.sub(r"\\\g<0>", path)


def _resolve_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
