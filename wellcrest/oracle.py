"""Reference SQL (DuckDB dialect) stating what queries return, used as tests.

Each ``.sql`` file beside the operators holds either a shared chain of
common table expressions (``*.cte.sql``) or the final statement of one
query. A query's full SQL is its chain followed by its statement; the
tables are expected as views named after the study tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators"

# Which shared chain each query's statement builds on.
CHAINS = {
    "enriched": "enriched.cte.sql",
}


def _read(name: str) -> str:
    return (SQL_DIR / name).read_text()


def query_sql(name: str) -> str:
    body = _read(f"{name}.sql")
    first = body.lstrip().splitlines()[0] if body.strip() else ""
    if first.startswith("-- uses:"):
        chains = first.split(":", 1)[1].split()
        ctes = ",\n".join(_read(CHAINS[c]).strip().rstrip(",") for c in chains)
        rest = body.split("\n", 1)[1] if "\n" in body else ""
        rest = rest.strip()
        if rest.upper().startswith("WITH "):
            return f"WITH {ctes},\n{rest[5:]}"
        return f"WITH {ctes}\n{rest}"
    return body


def all_sql() -> dict[str, str]:
    if not SQL_DIR.exists():
        return {}
    return {p.name[:-4]: query_sql(p.name[:-4]) for p in sorted(SQL_DIR.glob("*.sql")) if not p.name.endswith(".cte.sql")}
