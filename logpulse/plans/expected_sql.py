"""Expected-result SQL for the named jobs, as DuckDB statements over the same tables.

Each ``sql/<name>.sql`` file states what the job of that name returns,
written independently of the Spark code, for tests that compare the two.
Files continue the shared ``WITH`` list of ``sql/message_lines.sql``
(distinct messages, lines, outcomes and valid actions).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SHARED_STEPS = "message_lines"


def expected_sql(name: str) -> str:
    """The complete statement for one job."""
    shared = (SQL_DIR / f"{SHARED_STEPS}.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text()
    return f"{shared}\n{body}"


def expected_sql_names() -> list[str]:
    """Names of all jobs with expected-result SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != SHARED_STEPS)
