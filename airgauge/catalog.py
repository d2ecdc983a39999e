"""All jobs by name, and the SQL statements that define what they return."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from airgauge import (
    maintenance,
    models,
    plans,
    quality,
    reports,
    sketches,
    spatial,
    streaming,
)

Query = Callable[..., DataFrame]

PACKAGES = (plans, streaming, maintenance, reports, quality, spatial, sketches, models)

_SHARED_SQL_DIR = Path(__file__).parent / "operators"


def get_jobs() -> dict[str, Query]:
    """Every job, as a function of a Spark session and the folder that holds the tables."""
    return {
        name: getattr(package, name) for package in PACKAGES for name in package.__all__
    }


def summary(job: Query) -> str:
    """What a job does, in one line."""
    return inspect.getdoc(job).splitlines()[0]


def load_reference_sql(job: Query) -> str | None:
    """A DuckDB statement for the job's result, written for clarity and not for scale; None if there is none.

    It lies beside the job's code as ``NAME.sql``. A line ``-- uses: a, b`` brings in shared statements from
    the ``operators`` folder under those names.
    """
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not path.exists():
        return None
    shared: dict[str, str] = {}

    def load(file: Path) -> str:
        statement = file.read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.*)$", statement, re.MULTILINE):
            for name in line.split(", "):
                shared.setdefault(name, load(_SHARED_SQL_DIR / f"{name}.sql"))
        return statement

    main = load(path)
    clauses = ",\n".join(
        f"{name} AS (\n{statement})" for name, statement in shared.items()
    )
    return f"WITH {clauses}\nSELECT * FROM (\n{main})" if shared else main
