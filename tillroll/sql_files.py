"""Load the reference SQL that defines the expected results of the built-in queries.

The statements target DuckDB and use views named after the tables. They share no code with the
Spark implementation, so each is an independent check of its query.
"""

import sys
from collections.abc import Callable
from importlib.resources import files


def equivalent_sql(query: Callable) -> str | None:
    """Read ``sql/<query name>.sql`` from the query's package, or return ``None`` if it is missing."""
    package = sys.modules[query.__module__].__package__
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
