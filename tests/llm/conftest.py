import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(autouse=True)
def few_partitions(set_conf):
    set_conf({"spark.sql.shuffle.partitions": "3"})
