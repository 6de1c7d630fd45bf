"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support.compare import assert_rows
from yardbook.plans.sql import get_job_sql

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "n_chars": pa.int64()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}
# Column names that the operators also use internally.
COLLIDING_COLUMNS = """key document score label count node digest host cohort payload n_lines dropped side
    part size _own_key _word odd.name""".split()
_SYLLABLES = "ba do fen gi ka lü mor ne pa ri so tu vé wa".split()


def prose(seed: object, num_words: int) -> str:
    rng = random.Random(repr(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def words_of(text: str | None) -> list[str]:
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def weighted_jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / max((left | right).total(), 1)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in COLLIDING_COLUMNS))


def create_docs_df(spark, rows) -> DataFrame:
    """Create a DataFrame from (id, text) pairs, with extra columns to expose name collisions."""
    return with_colliding_columns(
        create_table_df(spark, "documents", rows).drop("n_chars")
    )


def with_colliding_values(rows) -> list[tuple]:
    """Append the extra column values that :func:`create_docs_df` adds to each row."""
    return [(*row, *COLLIDING_COLUMNS) for row in rows]


def create_table_df(spark, name: str, rows) -> DataFrame:
    return spark.createDataFrame(_table(name, rows))


def write_corpus(data_dir: Path, **rows) -> str:
    """Write a data directory from tuples keyed by table name; omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(_table(name, rows.get(name, [])), data_dir / f"{name}.parquet")
    return str(data_dir)


def _table(name: str, rows) -> pa.Table:
    records = [dict(zip(SCHEMAS[name], row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(SCHEMAS[name]))


def assert_matches_sql(query, spark, data_dir: str) -> None:
    """Assert that the query's leading columns match its reference SQL in names, types and rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        expected = conn.sql(get_job_sql(query)).to_arrow_table()
    result_df = query(spark, data_dir)
    actual_df = result_df.select(result_df.columns[: expected.num_columns])
    schema = actual_df.limit(0).toArrow().schema
    assert (schema.names, schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows(actual_df, expected.to_pylist())
