"""Reference SQL: plain statements over the stored tables that state what a query
returns, used to check the Spark plans against an independent engine.

Each file is named for what it computes and reads the tables as views under their
own names, with the default parameters of its query. A file may use another file's
result as a subquery by writing ``{{other}}``.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql`` with every ``{{other}}`` replaced by that file's text."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "\n" + reference_sql(m.group(1)) + "\n", text)


def available() -> list[str]:
    """Names of the query statements (files starting with ``_`` are shared parts)."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))
