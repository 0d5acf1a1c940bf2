"""DuckDB statements stating what each job returns, over views named like the tables.

They serve as independent checks of the Spark jobs: each file is named after
the job whose result it computes.  Times are compared as instants, so the
statements keep timestamps with time zone and do day arithmetic in epoch
milliseconds.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
