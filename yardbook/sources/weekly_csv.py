"""Weekly CSV output that any reader can consume directly, because it contains no stale files.

Each league week is a partition such as ``csv/season=2021/playoffs=false/saved_week=3/league_id=7``
containing ``part-00000.csv``, plus more part files only if it is very large. A rerun rewrites the
weeks it covers, replacing each part file in place. Part files that are no longer needed are
truncated to their header. Other league weeks are neither read nor rewritten.
"""

import posixpath
from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardbook.functions.arrays import evaluate_once
from yardbook.functions.csv_text import join_fields, split_fields
from yardbook.functions.seasons import saved_week
from yardbook.functions.text import DASH, plain_number
from yardbook.functions.urls import fill_template
from yardbook.jvm import Storage, escape_glob
from yardbook.operators.ordered import order_groups
from yardbook.runtime import materialize_table, max_group_rows
from yardbook.sources import mounted_files
from yardbook.sources.plain_files import (
    writer_partitioned_by_path,
    commit_staged_files,
    list_staged_files,
    map_paths_concurrently,
    replace_mounted_files,
)

PARTITION_COLUMNS = {
    "season": "int",
    "playoffs": "boolean",
    "saved_week": "int",
    "league_id": "bigint",
}

_CSV_DIALECT = {"header": True, "escape": '"', "lineSep": "\n"}
_NO_TRIM_OPTIONS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_WRITE_OPTIONS = _CSV_DIALECT | _NO_TRIM_OPTIONS | {"nullValue": DASH}
# Serialized records pass through unchanged: cleaned text never contains this sep, quote or escape.
_VERBATIM_OPTIONS = _NO_TRIM_OPTIONS | {
    "lineSep": "\n",
    "sep": "\t",
    "quote": "\v",
    "escape": "\f",
}
# Read every value as a literal string, so empty strings and dashes do not become null.
_READ_OPTIONS = _CSV_DIALECT | {
    "nullValue": "\0",
    "multiLine": True,
    "enforceSchema": False,
}
_GROUPS_PER_TASK = 5
_WEEK_PARTITION_PATTERN = r"\A" + "".join(
    f"{name}=[^/]+/" for name in PARTITION_COLUMNS
)


class WeeklyCsv:
    """One site's weekly CSV files under ``path``. Input rows and weeks are keyed by crawl week.

    Writes take ``estimated_rows``, an upper estimate of the row count, to avoid running a count.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._storage = Storage(spark, f"{path}/csv")

    def read(self, labels: Collection[str]) -> DataFrame:
        """Read all records written by :meth:`write` as strings, plus the ``PARTITION_COLUMNS``."""
        if self._storage.mount:
            return _parse_labeled_records(self._mounted_records(labels), labels)
        return self._read(labels, _READ_OPTIONS)

    def read_in_order(self, labels: Collection[str]) -> DataFrame:
        """Like :meth:`read`, adding each record's position within its league week as ``place``."""
        if self._storage.mount:
            records_df = self._mounted_records(labels)
            order = ["file_name", "record_no"]
            numbered_df = order_groups(
                records_df, list(PARTITION_COLUMNS), order, keep=materialize_table
            ).rows
            return _parse_labeled_records(numbered_df, labels, "place")
        file_order = F.struct("_metadata.file_name", F.monotonically_increasing_id())
        records_df = self.read(labels).withColumn("_file_order", file_order)
        return order_groups(
            records_df, list(PARTITION_COLUMNS), ["_file_order"]
        ).rows.drop("_file_order")

    def read_fields(self, labels: Collection[str] | None) -> DataFrame:
        """Read each record as a ``fields`` array. ``labels`` may be None for per-file schemas."""
        if self._storage.mount:
            fields = evaluate_once(split_fields(F.col("record")))
            return self._mounted_records(labels).select(
                *PARTITION_COLUMNS, fields.alias("fields")
            )
        if labels is None:
            records_df = self._read(["record"], _VERBATIM_OPTIONS | {"header": True})
            return records_df.select(
                *PARTITION_COLUMNS, split_fields(F.col("record")).alias("fields")
            )
        return self.read(labels).select(
            *PARTITION_COLUMNS, F.array(*map(_quote_identifier, labels)).alias("fields")
        )

    def write(
        self,
        df: DataFrame,
        weeks_df: DataFrame,
        labels: dict[str, str],
        order: Sequence[str],
        estimated_rows: int,
    ) -> None:
        """Overwrite the league weeks in ``weeks_df`` with ``df``.

        ``labels`` maps the output columns to their headers. Numbers never use scientific notation.
        Read in file name order, a partition is sorted by the ``order`` columns, nulls last. Input
        too large for one task is range-partitioned, which makes Spark sample the sort keys first.
        """
        sort_keys = ["path", *map(F.asc_nulls_last, order)]
        with_path_df = _with_table_path(df, F.lit(""))
        if self.reads_twice(estimated_rows):
            partitioned_df = with_path_df.repartitionByRange(
                self._tasks(estimated_rows), *sort_keys
            )
        else:
            partitioned_df = with_path_df.repartition(
                self._tasks(estimated_rows), "path"
            )
        # Format all doubles in one array so that codegen does not emit a formatter per column.
        double_columns = [
            name
            for name, data_type in df.dtypes
            if name in labels and data_type == "double"
        ]
        formatted_doubles = F.transform(
            F.array(*map(_quote_identifier, double_columns)).cast("array<double>"),
            plain_number,
        )
        formatted_exprs = {
            name: f"_texts[{index}]" for index, name in enumerate(double_columns)
        }
        fields = (
            f"{formatted_exprs.get(c, _quote_identifier(c))} AS {_quote_identifier(label)}"
            for c, label in labels.items()
        )
        records_df = partitioned_df.sortWithinPartitions(*sort_keys).withColumn(
            "_texts", formatted_doubles
        )
        self._replace(records_df.selectExpr("path", *fields), weeks_df, _WRITE_OPTIONS)

    def write_with_own_columns(
        self, df: DataFrame, weeks_df: DataFrame, estimated_rows: int
    ) -> None:
        """Like :meth:`write` for tables that each have their own schema, with one file per page.

        ``df`` has ``page_id``, a 1-based ``row_no`` and the arrays ``labels`` and ``cells``, which
        contain cleaned text.
        """
        output_rows = F.when(
            F.col("row_no") == 1, F.array("labels", "cells")
        ).otherwise(F.array("cells"))
        lines_df = _with_table_path(df, F.col("page_id")).select(
            "path", "row_no", F.posexplode(output_rows)
        )
        records_df = lines_df.select(
            "path", "row_no", "pos", join_fields(F.col("col")).alias("record")
        )
        partitioned_df = records_df.repartition(self._tasks(estimated_rows), "path")
        partitioned_df = partitioned_df.sortWithinPartitions("path", "row_no", "pos")
        self._replace(
            partitioned_df.select("path", "record"), weeks_df, _VERBATIM_OPTIONS
        )

    def reads_twice(self, estimated_rows: int) -> bool:
        """Return whether :meth:`write` needs an extra sampling pass for this many rows."""
        return estimated_rows > self._rows_per_task

    @property
    def _rows_per_task(self) -> int:
        return _GROUPS_PER_TASK * max_group_rows(self._spark)

    def _tasks(self, num_rows: int) -> int:
        return max(
            num_rows // self._rows_per_task, self._spark.sparkContext.defaultParallelism
        )

    def _read(self, labels: Collection[str], options: dict) -> DataFrame:
        column_types = dict.fromkeys(labels, "string") | PARTITION_COLUMNS
        root = self._storage.root
        schema = ", ".join(
            f"{_quote_identifier(name)} {data_type}"
            for name, data_type in column_types.items()
        )
        paths = [escape_glob(root)] if self._storage.exists(root) else []
        return self._spark.read.options(**options).csv(paths, schema)

    def _mounted_records(self, labels: Collection[str] | None) -> DataFrame:
        """Read the unparsed data records, validating each header against ``labels`` if given."""
        root = self._storage.mount
        path = F.col("path")
        record = F.col("record")
        files_df = mounted_files.list_all_files(
            self._spark, root, path.rlike(rf"{_WEEK_PARTITION_PATTERN}[^/]+\z")
        )
        is_data = F.col("record_no") > 0
        if labels is not None:
            header_error = F.raise_error(
                F.concat(F.lit("The header differs from the labels: "), path)
            )
            header_matches = split_fields(record) == F.lit(list(labels))
            is_data = (
                F.when(is_data, True)
                .when(header_matches, False)
                .otherwise(header_error)
            )
        records_df = mounted_files.read_records(files_df, root).filter(is_data)
        segments = F.col("_steps")
        partition_values = (
            F.substring_index(segments[index], "=", -1).cast(data_type).alias(name)
            for index, (name, data_type) in enumerate(PARTITION_COLUMNS.items())
        )
        return records_df.withColumn("_steps", F.split(path, "/")).select(
            *partition_values,
            F.element_at(segments, -1).alias("file_name"),
            "record_no",
            "record",
        )

    def _replace_mounted(
        self, records_df: DataFrame, weeks_df: DataFrame, options: dict
    ) -> None:
        storage = self._storage
        labels = records_df.columns[1:]
        csv_options = {name: str(value) for name, value in options.items()}
        text = F.to_csv(F.struct(*map(_quote_identifier, labels)), csv_options).alias(
            "text"
        )
        header, existing_parts_df = "", None
        if options.get("header"):
            header_expr = F.to_csv(F.struct(*map(F.lit, labels)), csv_options)
            header = self._spark.sql("VALUES (0)").select(header_expr).first()[0] + "\n"
        if storage.exists(storage.root):
            dirs_df = weeks_df.select(_partition_path().alias("path")).distinct()
            files_df = mounted_files.list_files(dirs_df, storage.mount, levels=0)
            existing_parts_df = files_df.filter(
                F.col("path").rlike(rf"{_WEEK_PARTITION_PATTERN}part-[^/]*\.csv\z")
            )
        directory = F.substring_index("path", "/", len(PARTITION_COLUMNS))
        part_no = (
            F.row_number().over(Window.partitionBy(directory).orderBy("path", "task"))
            - 1
        )
        target_path = F.format_string("%s/part-%05d.csv", directory, part_no)
        replace_mounted_files(
            storage,
            records_df.select("path", text),
            existing_parts_df,
            target_path,
            header,
        )

    def _replace(
        self, records_df: DataFrame, weeks_df: DataFrame, options: dict
    ) -> None:
        if self._storage.mount:
            self._replace_mounted(records_df, weeks_df, options)
            return
        storage = self._storage
        files_by_dir = defaultdict(list)
        with storage.drafts() as staging_dir:
            writer_partitioned_by_path(records_df).csv(staging_dir, **options)
            for path, files in list_staged_files(storage, staging_dir).items():
                files_by_dir[posixpath.dirname(path)] += files
            staged_by_target = {
                f"{storage.root}/{directory}/part-{part_no:05d}.csv": staged_path
                for directory, files in files_by_dir.items()
                for part_no, staged_path in enumerate(files)
            }
            commit_staged_files(
                storage,
                staging_dir,
                staged_by_target,
                self._parts_of(weeks_df) - staged_by_target.keys(),
            )

    def _parts_of(self, weeks_df: DataFrame) -> set[str]:
        def list_part_files(directory: str) -> list[str]:
            return [
                f"{directory}/{name}"
                for name in self._storage.glob(directory, "part-*.csv")
            ]

        root = self._storage.root
        if not self._storage.exists(root):
            return set()
        partition_dirs = weeks_df.select(_partition_path()).distinct().toLocalIterator()
        return set().union(
            *map_paths_concurrently(
                list_part_files,
                (f"{root}/{directory}" for (directory,) in partition_dirs),
            )
        )


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _parse_labeled_records(
    records_df: DataFrame, labels: Collection[str], *extra_columns: str
) -> DataFrame:
    parsed_df = records_df.withColumn(
        "_fields", evaluate_once(split_fields(F.col("record")))
    )
    fields = (
        F.get("_fields", index).alias(label) for index, label in enumerate(labels)
    )
    return parsed_df.select(*fields, *PARTITION_COLUMNS, *extra_columns)


def _partition_path() -> Column:
    template = "/".join(f"{name}={{{name}}}" for name in PARTITION_COLUMNS)
    return fill_template(template, saved_week=saved_week())


def _with_table_path(df: DataFrame, table_id: Column) -> DataFrame:
    """Add the ``path`` of each row's table, using a generator to prevent constant folding.

    Spark removes constants from a sort order and then re-sorts a partitioned write by its partition
    columns alone, which loses the record order.
    """
    return df.withColumn(
        "path", evaluate_once(F.concat_ws("/", _partition_path(), table_id))
    )
