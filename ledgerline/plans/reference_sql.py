"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each query is a file in ``sql/`` beside this module, named after the job.
The queries read the landed tables as views named ``customers``,
``employees``, ``products``, ``order_headers`` and ``order_lines`` and share
the cleaning steps in ``sql/clean_tables.sql``.  They are used as
independent checks of the Spark jobs.

Ratios are written ``{{ratio: num ;; den ;; places ;; factor}}`` and
expanded into exact integer arithmetic: both sides are scaled to HUGEINT
at five decimal places, ``(2|n| + |d|) // 2|d|`` rounds half away from
zero, and a decimal multiply scales the result back.  A zero or NULL
denominator gives NULL.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
CLEAN_TABLES = "clean_tables"


_RATIO = re.compile(r"\{\{ratio:(.*?)\}\}", re.S)
_SCALE = 100_000


def _exact_ratio(match: re.Match) -> str:
    num, den, places, factor = [p.strip() for p in match.group(1).split(";;")]
    places, factor = int(places), int(factor)
    n = f"(CAST(CAST(({num}) AS DECIMAL(38,5)) * {_SCALE} AS HUGEINT) * {factor * 10 ** places})"
    d = f"CAST(CAST(({den}) AS DECIMAL(38,5)) * {_SCALE} AS HUGEINT)"
    q = f"((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    unit = "1" if places == 0 else "0." + "0" * (places - 1) + "1"
    return (f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 THEN NULL "
            f"ELSE CAST(sign({n}) * sign({d}) * {q} AS DECIMAL(38,0)) * {unit} END)")


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != CLEAN_TABLES)


def reference_sql(name: str) -> str:
    """The full statement for job ``name``: the cleaning CTEs, then the
    query; a query with its own WITH list continues the shared one."""
    ctes = (SQL_DIR / f"{CLEAN_TABLES}.sql").read_text()
    ctes = "\n".join(line for line in ctes.splitlines() if not line.startswith("--"))
    query = (SQL_DIR / f"{name}.sql").read_text()
    if query.lstrip().upper().startswith("WITH "):
        sql = f"WITH {ctes},\n{query.lstrip()[5:]}"
    else:
        sql = f"WITH {ctes}\n{query}"
    return _RATIO.sub(_exact_ratio, sql)
