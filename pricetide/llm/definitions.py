"""Reference SQL, in DuckDB's dialect over a `documents` table, for the corpus queries expressible in SQL."""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")

RULE_COUNTS_SQL = (_SQL_DIR / "rule_counts.sql").read_text(encoding="utf-8")
NEAR_DUPLICATE_COMPONENTS_SQL = (_SQL_DIR / "near_duplicate_components.sql").read_text(
    encoding="utf-8"
)
