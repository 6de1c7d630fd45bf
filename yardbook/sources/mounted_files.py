"""Executor-side listing, reading and writing of many small files on a mounted filesystem.

Spark's file sources track every file on the driver, list each directory in a separate task and
commit files one at a time. A ``file:`` directory has the same path on every executor, so file paths
can stay in a DataFrame and be processed in parallel by the tasks. Throughout this module, ``path``
is relative to the storage root.
"""

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from yardbook.runtime import limit_python_batches, materialize_table

_FILES_PER_TASK = 20_000
_ROWS_PER_BATCH = 10_000
_BYTES_PER_BATCH = 4 << 20
# The listing is repartitioned across tasks after each directory level, up to this depth.
_DISTRIBUTED_LISTING_LEVELS = 3


def write_staged_files(
    lines_df: DataFrame, staging_dir: str, header: str, line_end: str
) -> DataFrame:
    """Write the ``text`` of consecutive rows sharing a ``path`` to one file in ``staging_dir``.

    Returns each staged file (``draft``) with its ``path`` and ``task``. Every task attempt has its
    own directory, and only files from the attempts that Spark accepted are returned.
    """

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        attempt_dir = f"{staging_dir}/{uuid.uuid4().hex}"
        os.makedirs(attempt_dir)
        for file_no, (path, group) in enumerate(groupby(rows, itemgetter(0))):
            # Pad to the target name's length so an overlong name fails before any file is replaced.
            staged_path = f"{attempt_dir}/{file_no}".ljust(
                len(attempt_dir) + 1 + _max_segment_bytes(path), "_"
            )
            try:
                with open(staged_path, "x", encoding="utf-8", newline="") as file:
                    file.write(header)
                    file.writelines(f"{text or ''}{line_end}" for _, text in group)
            except OSError as error:
                raise OSError(
                    f"[TASK_WRITE_FAILED] Cannot write {path}: {error}"
                ) from error
            yield path, staged_path

    text_df = lines_df.select("path", F.make_valid_utf8("text").alias("text"))
    staged_df = _map_rows(text_df, write_partition, "path string, draft string")
    return materialize_table(staged_df.withColumn("task", F.spark_partition_id()))


def move_staged_files(staged_df: DataFrame, root: str) -> None:
    """Move each staged file (``draft``) to its ``path``. Task retries skip files already moved."""

    def move_file(path: str, staged_path: str) -> None:
        target = f"{root}/{path}"
        try:
            os.replace(staged_path, target)
        except FileNotFoundError:
            if os.path.exists(staged_path) or not os.path.exists(target):
                os.makedirs(os.path.dirname(target), exist_ok=True)
                os.replace(staged_path, target)

    _for_each(staged_df.select("path", "draft"), move_file)


def truncate_to_headers(paths_df: DataFrame, root: str, staging_dir: str) -> None:
    """Atomically truncate each file to its first line, skipping files that do not exist."""

    def truncate_file(path: str) -> None:
        target = Path(f"{root}/{path}")
        staged_path = Path(staging_dir, uuid.uuid4().hex)
        if target.is_file():
            os.makedirs(staging_dir, exist_ok=True)
            with target.open("rb") as file:
                staged_path.write_bytes(file.readline().rstrip(b"\r\n") + b"\n")
            staged_path.replace(target)

    _for_each(paths_df.select("path"), truncate_file)


def list_files(
    dirs_df: DataFrame, root: str, levels: int = _DISTRIBUTED_LISTING_LEVELS
) -> DataFrame:
    """Recursively list each file's ``path``, excluding files that Spark treats as hidden."""

    def expand_dirs(rows: Iterator[tuple], recursive: bool) -> Iterator[tuple]:
        for path, is_dir in rows:
            if not is_dir:
                yield path, False
            else:
                entries = _iter_visible_entries(root, path)
                yield from expand_dirs(entries, True) if recursive else entries

    entries_df = dirs_df.select("path", F.lit(True).alias("is_folder"))
    schema = "path string, is_folder boolean"
    for _ in range(levels):
        entries_df = _repartition_for_file_io(
            _map_rows(entries_df, partial(expand_dirs, recursive=False), schema)
        )
    return _map_rows(
        _repartition_for_file_io(entries_df),
        partial(expand_dirs, recursive=True),
        schema,
    ).select("path")


def list_all_files(spark: SparkSession, root: str, predicate: Column) -> DataFrame:
    """Run :func:`list_files` on ``root``, filter by ``predicate`` and materialize the result."""
    root_df = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    return materialize_table(list_files(root_df, root).where(predicate))


def read_files(listing_df: DataFrame, root: str) -> DataFrame:
    """Add the ``content`` and ``modificationTime`` of each row's file, or nulls if it is missing."""
    file_schema = DataType.fromDDL("content binary, modificationTime timestamp")
    arrow_fields = list(to_arrow_schema(file_schema))

    def read_file(path: str | None) -> tuple:
        if (
            path is None
            or ".." in path.split("/")
            or not os.path.isfile(f"{root}/{path}")
        ):
            return None, None
        with open(f"{root}/{path}", "rb", buffering=0) as file:
            return file.read(), os.fstat(file.fileno()).st_mtime_ns // 1000

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for chunk in _iter_batches(map(read_file, batch["path"].to_pylist())):
                output_batch = batch.slice(offset, len(chunk))
                offset = offset + len(chunk)
                for field, values in zip(arrow_fields, zip(*chunk)):
                    output_batch = output_batch.append_column(
                        field, pa.array(values, field.type)
                    )
                yield output_batch

    schema = StructType([*listing_df.schema, *file_schema])
    return _repartition_for_file_io(listing_df, listing_df.count()).mapInArrow(
        read_partition, schema
    )


def read_records(listing_df: DataFrame, root: str) -> DataFrame:
    """Read each CSV ``record`` of the listed files, with its ``path`` and 0-based ``record_no``.

    Quoted fields may span multiple lines. Empty lines are skipped.
    """

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (path,) in rows:
            with open(f"{root}/{path}", "rb") as file:
                for record_no, record in enumerate(
                    filter(None, _iter_csv_records(file))
                ):
                    yield record, path, record_no

    files_df = _repartition_for_file_io(listing_df.select("path"), listing_df.count())
    records_df = _map_rows(
        files_df, read_partition, "record binary, path string, record_no bigint"
    )
    return records_df.withColumn("record", F.col("record").cast("string"))


def _iter_csv_records(lines: Iterable[bytes]) -> Iterator[bytes]:
    buffered_lines = []
    for line in lines:
        if bool(buffered_lines) != line.count(b'"') % 2:
            buffered_lines.append(line)
        else:
            yield b"".join(buffered_lines) + line.removesuffix(b"\n")
            buffered_lines = []
    yield b"".join(buffered_lines)


def _max_segment_bytes(path: str) -> int:
    return max(map(len, path.encode().split(b"/")))


def _iter_visible_entries(root: str, directory: str) -> Iterator[tuple[str, bool]]:
    if not os.path.isdir(f"{root}/{directory}"):
        return
    with os.scandir(f"{root}/{directory}") as entries:
        for entry in entries:
            name = entry.name
            if not (name[0] == "." or name[0] == "_" and "=" not in name):
                yield f"{directory}/{name}" if directory else name, entry.is_dir()


def _repartition_for_file_io(df: DataFrame, num_files: int = 0) -> DataFrame:
    """Repartition to an explicit count, since a path's size does not reflect its I/O cost."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        parallelism * (1 + num_files // (parallelism * _FILES_PER_TASK)), "path"
    )


def _iter_batches(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Yield batches bounded by row count and by the total size of the first column."""
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += len(row[0] or "")
        if size >= _BYTES_PER_BATCH or len(chunk) == _ROWS_PER_BATCH:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _map_rows(df: DataFrame, partition_fn: Callable, ddl: str) -> DataFrame:
    schema = to_arrow_schema(DataType.fromDDL(ddl))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for chunk in _iter_batches(partition_fn(rows)):
            yield pa.record_batch(list(zip(*chunk)), schema=schema)

    limit_python_batches(df.sparkSession)
    return df.mapInArrow(map_batches, ddl)


def _for_each(df: DataFrame, row_fn: Callable) -> None:
    def process_partition(rows: Iterator[tuple]) -> list:
        for row in rows:
            row_fn(*row)
        return []

    _map_rows(_repartition_for_file_io(df), process_partition, "path string").collect()
