"""Reference SQL for DuckDB stating what a job returns, used to test the
jobs independently. Each statement reads the stored tables registered as
views under their names (inv_active, inv_closed, inv_tracking, ...) and
lives in ``sql/<job>.sql``."""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The reference SQL of one job."""
    return resources.files("obralens.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Jobs that have reference SQL."""
    folder = resources.files("obralens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def all_queries() -> dict[str, str]:
    return {n: load(n) for n in names()}
