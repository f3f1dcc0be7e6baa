"""Ready-made analyses. Each ``run_*`` function takes ``(spark, tables_dir)``.

Where a result can be stated in plain SQL, the statement lives beside the code
as ``<query>.sql`` (standard SQL over the input tables as views); the tests
compare the Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL statement of a query, read from ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of every query that has a reference SQL statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
