"""Reference SQL queries for independently validating the jobs that can be expressed in SQL.

Each query is a ``<job>.sql`` file next to the job's module, written in DuckDB's dialect against
views named after the input tables. Queries may use the common CTEs in ``terms.sql``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def with_common_ctes(query: str) -> str:
    """Build a complete SQL statement by prepending the common CTEs to ``query``."""
    return (
        f"{Path(__file__).with_name('terms.sql').read_text()}SELECT * FROM (\n{query})"
    )


def get_job_sql(job: Callable) -> str:
    """Return the complete SQL statement that produces the same rows as ``job``."""
    return with_common_ctes(
        Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql").read_text()
    )
