"""Export of one plain, portable CSV file per site and league week, named as in the archive."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.csv_text import first_field, join_fields, split_fields
from yardbook.functions.seasons import saved_week
from yardbook.functions.text import DASH, plain_number, to_integer
from yardbook.functions.urls import fill_template, url_parameter
from yardbook.jvm import Storage, escape_glob
from yardbook.operators.key_sets import materialize_keys
from yardbook.plans.archive.legacy_files import (
    get_latest_files,
    is_value,
    sum_numeric_fields,
)
from yardbook.plans.pages.publishing import SiteJob, all_jobs, get_job_readers
from yardbook.plans.pages.quarantine import quarantine
from yardbook.runtime import materialize_table, new_scratch_path, run_concurrently
from yardbook.sites import sheets
from yardbook.sites.catalog import SITES, Site
from yardbook.sources import mounted_files
from yardbook.sources.plain_files import write_files
from yardbook.sources.tables import read_table


def write_named_files(
    checked: DataFrame,
    jobs: Sequence[SiteJob],
    out_dir: str,
    file_names: Mapping[str, str],
) -> DataFrame:
    """Write ``out_dir/files/<league_id>/<file name>`` per week of materialized, validated pages.

    ``file_names`` overrides a site's default file name template, with ``season`` and ``week``
    placeholders. A rerun overwrites only the files of these weeks; a file whose week no longer has
    any rows keeps only its header. Returns the ``path``, relative to ``files``, of each file that
    has rows.
    """

    def write_site(job: SiteJob) -> DataFrame:
        return write_site_files(
            job.weekly_rows(checked), checked, job, out_dir, file_names
        )

    written_paths = run_concurrently(
        checked.sparkSession, *(partial(write_site, job) for job in jobs)
    )
    return reduce(DataFrame.union, written_paths)


def export_weeks(
    fetches: DataFrame,
    jobs: Sequence[SiteJob],
    out_dir: str,
    file_names: Mapping[str, str],
) -> DataFrame:
    """Run :func:`write_named_files` and quarantine invalid pages.

    Returns the written files as parsed by the archive reader.
    """
    spark = fetches.sparkSession
    checked = sheets.check_and_materialize(fetches, *get_job_readers(jobs))
    write = partial(write_named_files, checked, jobs, out_dir, file_names)
    written_paths, _ = run_concurrently(
        spark, write, partial(quarantine, checked, out_dir)
    )
    sites = [
        replace(site, file_name=file_names.get(site.name, site.file_name))
        for site in SITES
    ]
    return get_latest_files(_to_export_files(written_paths, f"{out_dir}/files"), sites)


def named_weekly_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Export one named CSV file per site and league week, then read each back and summarize it.

    If two weeks share a file name, the playoff week takes precedence. If site ``single`` has
    several pages for a file, the last is used. Each summary has the file's labels, record and
    value counts, the sum of its numeric values, and the first field of each record in order.
    """
    fetches = read_table(spark, data_dir, "stored_pages")
    jobs = all_jobs(spark, data_dir)
    files = export_weeks(
        fetches, jobs, out_dir or new_scratch_path(spark, "named"), file_names or {}
    )
    # Most fields are dashes, so filter them out per record to avoid accumulating them per file.
    values = F.transform(
        "records", lambda record: F.filter(split_fields(record), is_value)
    )
    first_fields = F.transform("records", first_field)
    return files.withColumn("values", F.flatten(values)).select(
        "site",
        "league_id",
        "season",
        F.col("week_no").alias("saved_week"),
        "file_name",
        F.col("header").alias("labels"),
        F.size("records").cast("long").alias("record_count"),
        F.size("values").cast("long").alias("value_count"),
        sum_numeric_fields("values").alias("number_sum"),
        F.transform(first_fields, lambda field: F.when(is_value(field), field)).alias(
            "first_fields"
        ),
    )


def write_site_files(
    rows: DataFrame,
    checked: DataFrame,
    job: SiteJob,
    out_dir: str,
    file_names: Mapping[str, str],
) -> DataFrame:
    """Write one site's files from the weekly ``rows`` of its pages; see :func:`write_named_files`."""
    name_template = file_names.get(job.site.name, job.site.file_name)
    if job.table is None:
        labels = F.col("labels")
        version = F.struct("playoffs", "page_id")
        header = labels
        record = join_fields(F.col("cells"))
    else:
        labels = F.lit(None).cast("array<string>")
        version = F.struct("playoffs")
        header = F.lit(list(job.table.labels.values()))
        record = _format_csv_record(job.table.types)
    sort_columns = {f"by_{i}": key for i, key in enumerate(_record_sort_keys(job))}
    path = fill_template(f"{{league_id}}/{name_template}", week=saved_week()).alias(
        "path"
    )
    lines = rows.withColumns(sort_columns).select(
        path,
        version.alias("version"),
        labels.alias("labels"),
        record.alias("text"),
        *sort_columns,
    )
    lines = materialize_table(lines)
    # Deduplicate to one row per file version first, to avoid sorting all the lines.
    files = lines.select("path", "version", "labels").distinct().groupBy("path")
    files = files.agg(F.max(F.struct("version", "labels")).alias("winner"))
    files = materialize_table(files.select("path", "winner.*"))
    records = (
        materialize_keys(files, ["path", "version"]).join(lines, "semi").drop("labels")
    )
    headers = files.select("path", join_fields(header).alias("text"))
    sort_order = [F.asc_nulls_first("version"), *map(F.asc_nulls_last, sort_columns)]
    affected_paths = checked.filter(job.site.owns_row()).select(path).distinct()
    output_lines = records.unionByName(headers, allowMissingColumns=True)
    return write_files(output_lines, f"{out_dir}/files", sort_order, affected_paths)


def _record_sort_keys(job: SiteJob) -> list[Column]:
    """Return the sort keys for the site's crawl order, followed by the job's own sort keys."""
    return [*_crawl_sort_keys(job.site), *map(F.col, job.order)]


def _crawl_sort_keys(site: Site) -> list[Column]:
    position_rank = F.nullifzero(
        F.array_position(F.lit(list(site.pos_codes)), F.col("pos_code"))
    )
    param_names = [name for name in ("offset", "team") if f"{name}=" in site.path]
    param_values = [
        to_integer(url_parameter(F.col("url"), name)) for name in param_names
    ]
    return [position_rank, *param_values] if site.pos_codes else []


def _format_as_string(name: str, data_type: str) -> Column:
    return (
        plain_number(F.col(name))
        if data_type == "double"
        else F.col(name).cast("string")
    )


def _format_csv_record(types: Mapping[str, str]) -> Column:
    """Format the given columns as one CSV record.

    Numeric columns never need quoting. They bypass the lambda that quotes strings, since Spark
    does not apply codegen to a lambda or its input.
    """
    parts = []
    for is_string, names in groupby(types, lambda name: types[name] == "string"):
        fields = F.array(*(_format_as_string(name, types[name]) for name in names))
        parts.append(
            join_fields(fields) if is_string else F.array_join(fields, ",", DASH)
        )
    return F.concat_ws(",", *parts)


def _to_export_files(written_paths: DataFrame, base_dir: str) -> DataFrame:
    """Read the written files back as rows with the ``export_files`` schema."""
    spark = written_paths.sparkSession
    storage = Storage(written_paths.sparkSession, base_dir)
    if storage.mount:
        files = mounted_files.read_files(written_paths, storage.mount)
        files = files.withColumn("path", F.concat(F.lit(f"{storage.root}/"), "path"))
    else:
        paths = [
            escape_glob(f"{storage.root}/{path}")
            for (path,) in written_paths.toLocalIterator()
        ]
        files = spark.read.load(paths, "binaryFile")
    league_id, file_name = (
        F.regexp_extract("path", r".*/files/(-?\d+)/(.*)", group) for group in (1, 2)
    )
    return files.select(
        F.xxhash64("path").alias("file_id"),
        to_integer(league_id).alias("league_id"),
        file_name.alias("file_name"),
        F.col("modificationTime").alias("written_at"),
        F.col("content").cast("string").alias("csv_text"),
    )


JOBS = [named_weekly_export]
