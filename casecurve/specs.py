"""Load query specifications: reference DuckDB SQL stored in the ``sql`` folder next to each query's code.

The SQL is written for clarity rather than scale. Jobs never run it; tests use it to verify job output.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def list_queries_with_specs() -> list[str]:
    """Return the sorted names of the queries that have a specification."""
    return sorted(spec_path.stem for spec_path in _PACKAGE_DIR.glob("*/sql/*.sql"))


def load_spec_sql(name: str) -> str:
    """Load a query's reference SQL, ready to run against views named after the input tables."""
    (spec_path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    return prepend_shared_ctes(spec_path.read_text(encoding="utf-8"))


def prepend_shared_ctes(statement: str) -> str:
    """Prefix a statement with the CTEs shared by all specifications."""
    return f"{(_PACKAGE_DIR / 'shared_terms.sql').read_text(encoding='utf-8')}SELECT * FROM (\n{statement})"
