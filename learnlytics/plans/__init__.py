"""Report jobs and analyses.

Each module holds pure ``DataFrame -> DataFrame`` functions plus ``run_*``
wrappers that take ``(spark, source)`` -- a folder of Parquet tables or a
:class:`~learnlytics.sources.JdbcSource` -- read the raw tables and return the
result. Where plain SQL states a result exactly, a ``<name>.sql`` file beside the
module gives it in DuckDB's dialect over views named like the raw tables; the
tests compare the Spark job with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL (DuckDB dialect) that states what query ``name`` returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
