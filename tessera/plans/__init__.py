"""Mart models, report views, run-history analytics, SQL jobs and generators.

Next to several models lies a ``<name>.sql`` file: a statement of what the
model returns, written in plain SQL over the source tables (registered under their own
names). The test suite runs it with DuckDB and compares the results with the Spark
model. A ``{{other}}`` placeholder inlines the statement of another model as a subquery.
"""

from __future__ import annotations

import re
from importlib import resources

_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def model_sql(name: str, package: str = __name__) -> str:
    """The SQL statement of model ``name`` with its placeholders inlined."""
    text = resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    text = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _PLACEHOLDER.sub(lambda m: model_sql(m.group(1), package), text).strip().rstrip(";")


def model_sql_names(package: str = __name__) -> list[str]:
    """Names of the models that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(package).iterdir() if p.name.endswith(".sql"))
