"""Reference SQL: what a query returns, stated in plain SQL over the source
tables (registered as views under their table names).  Kept beside the plans
as `sql/<query>.sql` and used to test the Spark plans against another engine."""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("valuator.plans").joinpath("sql").iterdir()
                  if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files("valuator.plans").joinpath("sql", f"{name}.sql").read_text()
