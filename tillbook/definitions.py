"""Reference SQL definitions of the queries, not optimized for scale.

Each package's `sql/<query>.sql` defines that query's expected result in DuckDB SQL, over views
named after the raw tables. Tests validate the Spark implementations against these definitions.
"""

from pathlib import Path
from string import Template

PACKAGE_DIR = Path(__file__).parent


def get_definition_sql(query_name: str) -> str:
    """Return a query's reference SQL as one self-contained statement."""
    return with_common_tables(f"SELECT * FROM (\n{_load_statement(query_name)})")


def with_common_tables(select_sql: str) -> str:
    """Prepend the typed tables and shared CTEs to a SELECT statement."""
    return _load_statement("common_tables") + select_sql


def _load_statement(name: str) -> str:
    """Load a SQL file, recursively replacing each `${ref}` with the statement in `ref.sql`."""
    (path,) = PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    template = Template(path.read_text(encoding="utf-8"))
    return template.substitute(
        {ref: _load_statement(ref) for ref in template.get_identifiers()}
    )
