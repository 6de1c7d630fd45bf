"""Check that semi and anti joins against a key set are exact under every join strategy."""

import pytest

from tests.support.compare import assert_rows
from yardbook.operators import bloom, key_sets


@pytest.mark.parametrize("broadcast_keys", [1000, 100, 0])
def test_key_set_semi_and_anti_joins_are_exact(spark, monkeypatch, broadcast_keys):
    monkeypatch.setattr(key_sets, "MAX_BROADCAST_KEYS", broadcast_keys)
    monkeypatch.setattr(bloom, "MAX_WORDS", 1)
    rows = [(n // 2, "a", n) for n in range(400)] + [(None, "a", 400), (1, None, 401)]
    df = spark.createDataFrame(rows, "league int, site string, n int")
    key_set = key_sets.materialize_keys(
        df.filter("n < 300 OR n = 400"), ["league", "site"]
    )
    assert_rows(key_set.join(df, "semi"), rows[:300])
    assert_rows(key_set.join(df, "anti"), rows[300:])
