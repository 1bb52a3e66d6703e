"""DuckDB reference SQL for the reports, used to test the Spark plans.

Each ``sql/<report>.sql`` states what a report returns over the warehouse
tables registered as views under their own names.  Shared steps (the clean
fact, the panel and features) are written once as CTE fragments and
included with ``{{clean_fact_ctes}}`` / ``{{feature_ctes}}``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
FRAGMENTS = ("clean_fact_ctes", "feature_ctes")


def _fragment(name: str) -> str:
    lines = (SQL_DIR / f"{name}.sql").read_text().splitlines()
    return "\n".join(line for line in lines if not line.startswith("--"))


def reference_sql(name: str) -> str:
    """Complete DuckDB SQL text of one report."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    for frag in FRAGMENTS:
        text = text.replace("{{" + frag + "}}", _fragment(frag))
    return text


def report_names() -> list[str]:
    """Reports that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in FRAGMENTS)
