"""Independent reference SQL (DuckDB dialect) for each job's expected result.

A job's query is in ``sql/<job>.sql`` within its package. It reads the input tables by name and may
use the shared CTEs in ``selections.sql``. The tests compare each job against its reference query.
"""

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def _get_sql_path(job: Callable) -> Traversable:
    return files(job.__module__.rpartition(".")[0]) / "sql" / f"{job.__name__}.sql"


def has_sql(job: Callable) -> bool:
    """Check whether the job has reference SQL. Approximate and iterative jobs have none."""
    return _get_sql_path(job).is_file()


def read_job_sql(job: Callable) -> str:
    """Read the job's raw SQL, which runs standalone only if it uses no shared CTEs."""
    return _get_sql_path(job).read_text(encoding="utf-8")


def build_job_sql(job: Callable) -> str:
    """Build a self-contained query from the job's SQL and the shared CTEs."""
    return with_shared_ctes(read_job_sql(job))


def with_shared_ctes(query: str) -> str:
    """Wrap a query so that it can reference the shared CTEs."""
    shared_ctes = (files("fareline") / "selections.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{query}\n)"
