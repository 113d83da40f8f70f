"""Reference implementations of the queries in DuckDB SQL, run over a data directory's tables.

The statements live in each package's `sql` directory and are written for clarity, not for scale.
They share no code with the Spark jobs, so tests can use them to verify results independently.
"""

from pathlib import Path

_PACKAGE = Path(__file__).parent

# Queries that assign fact ids in an order the reference SQL cannot reproduce. Each maps to its id
# column and the grouping columns within which the ids are consecutive.
NONDETERMINISTIC_IDS = {
    "etl_end_to_end": ("fact_id", ["feed"]),
    "stream_star_load": ("fact_id", ["feed"]),
    "load_star_increment": ("fact_id", ["feed", "is_new"]),
    "fact_payments": ("payment_id", []),
    "fact_chargebacks": ("chargebacks_id", []),
}


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs, such as the decoded facts, to a statement."""
    shared_ctes = (_PACKAGE / "definitions.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}\nSELECT * FROM (\n{statement})"


def load_statements() -> dict[str, str]:
    """Load all SQL statements with their shared CTEs, keyed by query name."""
    return {
        path.stem: with_shared_ctes(path.read_text(encoding="utf-8"))
        for path in sorted(_PACKAGE.glob("*/sql/*.sql"))
    }


def load_deterministic_statements() -> dict[str, str]:
    """Load the SQL statements for queries with fully deterministic results."""
    return {
        name: sql
        for name, sql in load_statements().items()
        if name not in NONDETERMINISTIC_IDS
    }
