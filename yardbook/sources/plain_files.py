"""Write files with exact names to any storage that Spark can write to.

Files are staged next to the output, relying on Spark's handling of task failures and retries. Only
after the whole job succeeds is each staged file renamed to its target, replacing any existing file.
A failed job changes nothing and leaves no staged files. On a mounted filesystem the executors do
all of this (see ``mounted_files``). Python workers cannot access other storage, so there Spark's
writer stages the files and, as in Spark's own commit protocol, the driver renames them. Records are
never collected to the driver.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from yardbook.jvm import Storage
from yardbook.runtime import materialize_table
from yardbook.sources import mounted_files

_MAX_CONCURRENT_REQUESTS = 8


def write_files(
    lines_df: DataFrame,
    out_dir: str,
    order: list[Column | str],
    overwrite_paths_df: DataFrame | None = None,
    line_end: str = "\n",
) -> DataFrame:
    """Write one UTF-8 file per ``path`` in ``out_dir``, with its ``text`` rows sorted by ``order``.

    An existing file whose ``path`` is in ``overwrite_paths_df`` but receives no rows is truncated
    to its first line. All other files are untouched. Returns the ``path`` of each file written.
    """
    storage = Storage(lines_df.sparkSession, out_dir)
    is_rerun = overwrite_paths_df is not None and storage.exists(storage.root)
    # Use an explicit partition count, since opening a file costs the same regardless of its size.
    num_partitions = int(lines_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = lines_df.repartition(num_partitions, "path").sortWithinPartitions(
        "path", *order
    )
    if storage.mount:
        return replace_mounted_files(
            storage,
            sorted_df,
            overwrite_paths_df if is_rerun else None,
            line_end=line_end,
        )
    with storage.drafts() as staging_dir:
        writer_partitioned_by_path(sorted_df.select("path", "text")).text(
            staging_dir, lineSep=line_end
        )
        staged_files = list_staged_files(storage, staging_dir)
        staged_by_target = {
            _resolve_path(storage, path): staged_path
            for path, (staged_path,) in staged_files.items()
        }
        overwrite_paths = (
            (
                _resolve_path(storage, row.path)
                for row in overwrite_paths_df.toLocalIterator()
            )
            if is_rerun
            else ()
        )
        stale_paths = [
            path
            for path in overwrite_paths
            if path not in staged_by_target and storage.exists(path)
        ]
        commit_staged_files(storage, staging_dir, staged_by_target, stale_paths)
    written_paths = pa.table({"path": pa.array(list(staged_files), pa.string())})
    return lines_df.sparkSession.createDataFrame(written_paths)


def write_whole_files(files_df: DataFrame, out_dir: str) -> None:
    """Write each row's ``text`` to its ``path`` without adding a newline. Paths must be unique."""
    storage = Storage(files_df.sparkSession, out_dir)
    if storage.mount:
        replace_mounted_files(storage, files_df, None, line_end="")
        return
    # Spark always appends a line separator, so use each file's last character as the separator.
    text = F.left("text", F.length("text") - 1)
    last_char = F.right("text", F.lit(1))
    files_df = materialize_table(
        files_df.select("path", text.alias("text"), last_char.alias("end"))
    )
    for (last_char,) in (
        files_df.select("end").filter(F.col("end") != "").distinct().collect()
    ):
        write_files(
            files_df.filter(F.col("end") == last_char), out_dir, [], line_end=last_char
        )
    with storage.drafts() as staging_dir:
        for (path,) in (
            files_df.filter(F.col("end") == "").select("path").toLocalIterator()
        ):
            storage.write_text(_resolve_path(storage, path), "", staging_dir)


def replace_mounted_files(
    storage: Storage,
    lines_df: DataFrame,
    overwrite_paths_df: DataFrame | None,
    target_path: Column | None = None,
    header: str = "",
    line_end: str = "\n",
) -> DataFrame:
    """Like :func:`write_files`, for pre-partitioned, sorted lines on a mounted filesystem.

    ``target_path`` derives a file's final path from its ``path`` and ``task`` columns.
    """
    with storage.drafts() as staging_uri:
        staging_dir = staging_uri.removeprefix("file:")
        staged_df = mounted_files.write_staged_files(
            lines_df, staging_dir, header, line_end
        )
        staged_df = (
            staged_df
            if target_path is None
            else staged_df.withColumn("path", target_path)
        )
        written_df = staged_df.select("path")
        paths_df = (
            written_df
            if overwrite_paths_df is None
            else written_df.union(overwrite_paths_df.select("path"))
        )
        if target_path is None and (
            invalid_row := paths_df.filter(
                F.array_contains(_path_segments(), "..")
            ).first()
        ):
            _resolve_path(storage, invalid_row.path)
        mounted_files.move_staged_files(staged_df, storage.mount)
        if overwrite_paths_df is not None:
            mounted_files.truncate_to_headers(
                overwrite_paths_df.join(written_df, "path", "anti"),
                storage.mount,
                staging_dir,
            )
    return written_df


def writer_partitioned_by_path(df: DataFrame) -> DataFrameWriter:
    """Return a staging writer that produces one uncompressed file per task and ``path``."""
    return df.write.partitionBy("path").options(compression="none", maxRecordsPerFile=0)


def list_staged_files(storage: Storage, staging_dir: str) -> dict[str, list[str]]:
    """List the files :func:`writer_partitioned_by_path` wrote for each path, in task order."""
    files_by_path = defaultdict(list)
    for file in storage.glob(staging_dir, "path=*/part-*"):
        files_by_path[unquote(file.partition("/")[0].removeprefix("path="))].append(
            f"{staging_dir}/{file}"
        )
    return files_by_path


def commit_staged_files(
    storage: Storage,
    staging_dir: str,
    staged_by_target: dict[str, str],
    stale_paths: Iterable[str],
) -> None:
    """Move each staged file to its target, then truncate ``stale_paths`` to their headers."""

    def truncate_file(path: str) -> None:
        storage.write_text(path, f"{storage.first_line(path)}\n", staging_dir)

    map_paths_concurrently(
        lambda path: storage.move(staged_by_target[path], path), staged_by_target
    )
    map_paths_concurrently(truncate_file, stale_paths)


def map_paths_concurrently(request_fn: Callable, paths: Iterable[str]) -> list:
    """Run one storage request per path in a thread pool and return the results."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        return list(pool.map(request_fn, paths))


def _path_segments() -> Column:
    return F.split("path", "/")


def _resolve_path(storage: Storage, path: str) -> str:
    if ".." in path.split("/"):
        raise ValueError(f"The path {path!r} leads out of its folder.")
    return f"{storage.root}/{path}"
