"""Capture the physical plans of KeyedTable writes."""

from yardbook.sources.keyed_table import KeyedTable


def capture_write_plans(monkeypatch, set_conf) -> list[str]:
    """Disable auto-broadcast joins and return a list that collects each written batch's plan."""
    plans = []
    original_write = KeyedTable._write_batch

    def capture_and_write(table, df, partitions):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(table, df, partitions)

    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(KeyedTable, "_write_batch", capture_and_write)
    return plans
