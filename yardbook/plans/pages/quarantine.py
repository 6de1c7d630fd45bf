"""Quarantine table for inspecting pages that fail their site's validation rules."""

from pyspark.sql import DataFrame, SparkSession

from yardbook.keys import SITE_WEEK
from yardbook.sites.sheets import is_valid
from yardbook.sources.keyed_table import SEASON_PARTITIONING, KeyedTable
from yardbook.sources.tables import SCHEMAS

SCHEMA = f"{SCHEMAS['stored_pages']}, fault string, detail string"


def quarantine_table(
    spark: SparkSession, out_dir: str, key: list[str] = SITE_WEEK
) -> KeyedTable:
    """Return the table of invalid pages under ``out_dir``, with HTML, ``fault`` and ``detail``."""
    return KeyedTable(spark, f"{out_dir}/quarantine", SCHEMA, key, SEASON_PARTITIONING)


def quarantine(checked: DataFrame, out_dir: str, key: list[str] = SITE_WEEK) -> None:
    """Overwrite the quarantine for the checked weeks, so pages that are now valid are removed."""
    table = quarantine_table(checked.sparkSession, out_dir, key)
    table.replace(checked.filter(~is_valid()), checked)
