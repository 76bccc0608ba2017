"""Reference implementations of the queries in plain DuckDB SQL.

The statements follow the business rules literally and are not optimized: they enumerate every candidate,
row pair and day. This makes them an independent check on the Spark plans. They expect each input file
to be registered as a view of the same name. A ``${name}`` placeholder inlines another statement as a subquery.
"""

import re
from importlib import resources

_SUBQUERY = re.compile(r"\$\{(\w+)\}")


def load_statement(name: str) -> str:
    """Load the named SQL statement with all subquery placeholders expanded."""
    return expand_subqueries(
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_subqueries(sql: str) -> str:
    """Replace each ``${name}`` placeholder with the named statement as a subquery."""
    return _SUBQUERY.sub(lambda match: f"(\n{load_statement(match[1])})", sql)
