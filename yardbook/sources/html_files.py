"""Read pages saved as UTF-8 files from a folder on any storage that Spark supports."""

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.text import to_integer
from yardbook.jvm import Storage, escape_glob
from yardbook.runtime import materialize
from yardbook.sources import mounted_files
from yardbook.sources.plain_files import map_paths_concurrently

_PATH_PATTERN = r"/(-?\d+)/(-?\d+)/(-?\d+)_(-?\d+)\.html\z"


def read_html_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``<season>/<week_no>/<league_id>_<page_id>.html`` file verbatim into one row.

    The metadata columns are null where they cannot be parsed from the path.
    """
    season, week_no, league_id, page_id = (
        F.regexp_extract("path", _PATH_PATTERN, n) for n in range(1, 5)
    )
    return _read_binary_files(spark, folder).select(
        to_integer(page_id).alias("page_id"),
        to_integer(league_id).alias("league_id"),
        to_integer(season, "int").alias("season"),
        to_integer(week_no, "int").alias("week_no"),
        "path",
        F.col("length").alias("byte_count"),
        _decode_html(),
    )


def read_listed_files(listing: DataFrame, folder: str) -> DataFrame:
    """Add ``html`` and ``is_absent`` for the file at each row's ``path``, relative to ``folder``.

    Spark's reader skips empty files, so unmatched paths are checked against storage to
    distinguish empty files from missing ones.
    """
    spark = listing.sparkSession
    storage = Storage(listing.sparkSession, folder)
    if storage.mount:
        files = mounted_files.read_files(listing, storage.mount)
        return files.select(
            *listing.columns, _decode_html(), F.isnull("content").alias("is_absent")
        )
    files = spark.read.load(
        escape_glob(storage.root), "binaryFile", recursiveFileLookup=True
    )
    files = files.filter(~F.col("_metadata.file_name").endswith(".parquet"))
    files = files.select(
        F.substr("path", F.lit(len(storage.root) + 2)).alias("path"), _decode_html()
    )
    unmatched = materialize(listing.join(files, "path", "anti"))

    def get_path_if_empty(path: str) -> str | None:
        return path if storage.is_empty_file(f"{storage.root}/{path}") else None

    paths = (
        row.path
        for row in unmatched.select("path").dropna().distinct().toLocalIterator()
    )
    empty_files = pa.table(
        {
            "path": pa.array(
                map_paths_concurrently(get_path_if_empty, paths), pa.string()
            ).drop_null()
        }
    )
    empty_or_missing = unmatched.join(
        spark.createDataFrame(empty_files).withColumn("html", F.lit("")), "path", "left"
    )
    matched = listing.join(files, "path").withColumn("is_absent", F.lit(False))
    return matched.unionByName(
        empty_or_missing.withColumn("is_absent", F.isnull("html"))
    )


def _read_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read HTML files as binary, skipping empty files as Spark's ``binaryFile`` source does."""
    storage = Storage(spark, folder)
    if not (storage.mount and os.path.isdir(storage.mount)):
        options = {"recursiveFileLookup": True, "pathGlobFilter": "*.html"}
        return spark.read.load(folder, "binaryFile", **options)
    listing = mounted_files.list_all_files(
        spark, storage.mount, F.col("path").endswith(".html")
    )
    full_path = F.concat(F.lit(f"{storage.root}/"), "path")
    length = F.length("content").cast("long")
    files = mounted_files.read_files(listing, storage.mount)
    return files.withColumns({"path": full_path, "length": length}).filter(
        F.col("length") > 0
    )


def _decode_html() -> Column:
    return F.make_valid_utf8(F.col("content").cast("string")).alias("html")
