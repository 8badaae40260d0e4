"""Access to the expected-result SQL files shipped beside the operators.

Several operators carry a plain SQL statement stating what they return. The
statements run on DuckDB over the raw tables (registered as views under their
table names) and are used by the test-suite to check the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def sql_text(package: str, name: str) -> str:
    """Text of ``<name>.sql`` inside ``package``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def sql_names(package: str) -> list[str]:
    """Names of the SQL files inside ``package``."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(package).iterdir() if p.name.endswith(".sql")
    )
