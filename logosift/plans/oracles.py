"""DuckDB SQL stating the expected result of jobs whose result SQL can express.

Each ``sql/<job>.sql`` file, beside the batch jobs here and beside the
streaming jobs in ``logosift.streaming``, computes the named job's rows from the
workload's tables, registered as views under their table names.  Tests
compare the Spark jobs with these statements on small tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIRS = (Path(__file__).with_name("sql"), Path(__file__).parent.parent / "streaming" / "sql")


def load_oracles() -> dict[str, str]:
    """Job name -> SQL text, one entry per ``.sql`` file."""
    return {p.stem: p.read_text() for d in SQL_DIRS for p in sorted(d.glob("*.sql"))}


ORACLES: dict[str, str] = load_oracles()
