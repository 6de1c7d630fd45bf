import os
import uuid
from pathlib import Path

import pytest

from tests.support.inputs import write_tables
from tests.support.rough import write_dirty_tables
from yardbook.runtime import MAX_GROUP_ROWS_SETTING
from yardbook.session import build_session
from yardbook.sources.clubs import read_clubs
from yardbook.sources.layouts import read_layouts
from yardbook.sources.tables import read_table

# Datasets under TEST_DATA_DIR for end-to-end job comparisons. "rough" is generated from sf0.01.
DATA_SETS = os.environ.get("TEST_DATA_SETS", "rough").split(",")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "6g",
        # The tests run hundreds of tiny plans, so the optimising JIT compiler isn't worth its cost.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=DATA_SETS)
def data_dir(request, data_root, tmp_path_factory) -> str:
    if request.param == "rough":
        return write_dirty_tables(
            tmp_path_factory.mktemp("rough"), str(data_root / "sf0.01")
        )
    return str(data_root / request.param)


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def layouts(spark, small_dir):
    return read_layouts(spark, small_dir)


@pytest.fixture(scope="session")
def clubs(spark, small_dir):
    return read_clubs(spark, small_dir)


@pytest.fixture
def make_tables(tmp_path_factory, small_dir):
    """Build a data directory from rows keyed by table name; omitted tables are empty."""
    return lambda **rows: write_tables(
        tmp_path_factory.mktemp("tables"), small_dir, **rows
    )


@pytest.fixture
def set_conf(spark):
    """Override session configuration for the duration of one test."""
    original_conf = {}

    def apply_overrides(settings: dict) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def split_groups(set_conf):
    """Lower the group size limit so that even a three-row group is too large for one task."""
    set_conf({MAX_GROUP_ROWS_SETTING: "2"})


@pytest.fixture
def frame(spark, make_tables):
    """Build one input table as a DataFrame."""
    return lambda table, *rows: read_table(
        spark, make_tables(**{table: list(rows)}), table
    )


@pytest.fixture
def remote(set_conf, tmp_path) -> str:
    """Return a ViewFs URI for ``tmp_path`` that only the Hadoop FileSystem API can open."""
    mount_table = uuid.uuid4().hex
    set_conf({f"fs.viewfs.mounttable.{mount_table}.link./mounted": tmp_path.as_uri()})
    return f"viewfs://{mount_table}/mounted"
