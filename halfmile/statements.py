"""Reference DuckDB queries that express the output of some jobs in plain SQL. The jobs do not use them."""

from collections.abc import Callable
from importlib import resources


def read_job_sql(job: Callable) -> str:
    """Read a job's query from the `sql` folder next to its module. The query references input tables by name."""
    package = job.__module__.rpartition(".")[0]
    return (
        resources.files(package)
        .joinpath("sql", f"{job.__name__}.sql")
        .read_text(encoding="utf-8")
    )
