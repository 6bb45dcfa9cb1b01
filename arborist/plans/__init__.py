"""Composed pipelines and runnable jobs over a stored vocabulary snapshot.

Beside each job lies a ``<query>.sql`` file: the same result stated in plain
SQL over tables named ``atoms``, ``positions``, ``relations`` and
``extensions``. The tests run it in DuckDB and compare it with the job.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str, package: str = __name__) -> str:
    """The SQL statement stored as ``<name>.sql`` in ``package``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text()
