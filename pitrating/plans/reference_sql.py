"""Reference SQL for the jobs, for checking them against an independent engine.

Each ``<name>.sql`` file beside this module states what one job (or one
shared step) returns, in DuckDB SQL over the raw tables registered as views
under their table names. The SQL is written in a different style from the
Spark plans (``DISTINCT ON``, ``ASOF JOIN``, correlated subqueries), so a
shared mistake is unlikely.

A file may start with ``-- needs: a, b@tag`` naming the steps it reads. They
are inlined as common table expressions. ``@tag`` renders that step and
everything below it with the parameters of the tag (a second report date),
under the name ``<step>__<tag>``. Parameters are written ``$name``.
"""

from __future__ import annotations

import re
from pathlib import Path
from string import Template

SQL_DIR = Path(__file__).parent

# Integer and trimming patterns, identical to the ones the Spark plans use.
_WS = r"[ \t\n\x0B\f\r]"
INTEGER_PATTERN = rf"'^{_WS}*([+-]?[0-9]+){_WS}*$'"
TRIM_PATTERN = rf"'^{_WS}+|{_WS}+$'"

# Parameter values of the default runs (the jobs module has the same defaults).
DEFAULT_PARAMS = {
    "report_date": "DATE '2025-06-30'",
    "today": "DATE '2025-07-01'",
    "cutover": "TIMESTAMP '2023-10-10 00:00:00'",
    "as_of": "TIMESTAMP '2023-10-10 00:00:00'",
    "restated_by": "TIMESTAMP '2026-06-30 00:00:00'",
    "earlier_run": "TIMESTAMP '2025-07-01 00:00:00'",
    "most_holders": "5",
    "max_days": "30",
    "outlier_limit": "6.0",
    "steps": "['signup', 'view', 'click', 'purchase']",
    "within": "INTERVAL 1 DAY",
    "models": "('FA_FIN')",
    "int_re": INTEGER_PATTERN,
    "trim_re": TRIM_PATTERN,
}

# Parameter sets selected with ``@tag``.
TAG_PARAMS = {
    "before": {"report_date": "DATE '2024-06-30'"},
    "after": {"report_date": "DATE '2025-06-30'"},
    "wider": {"models": "('FA_FIN', 'QL_SME', 'FA_RE')"},
    "restated": {"as_of": "TIMESTAMP '2026-06-30 00:00:00'"},
    "end_of_time": {"report_date": "DATE '9999-12-31'"},
    "all_current": {"cutover": "TIMESTAMP '1900-01-01 00:00:00'"},
    "d2023h2": {"report_date": "DATE '2023-12-31'"},
    "d2024h1": {"report_date": "DATE '2024-06-30'"},
    "d2024h2": {"report_date": "DATE '2024-12-31'"},
    "d2025h1": {"report_date": "DATE '2025-06-30'"},
    "d2025h2": {"report_date": "DATE '2025-12-31'"},
}

# Under these tags the tables hold only the rows loaded by a time.
TABLES_BY_LOAD_TIME = ("scenario", "entity_legacy", "statement_legacy", "statement_current")
LOADED_BY = {"earlier_run": "TIMESTAMP '2025-07-01 00:00:00'"}

_NEEDS = re.compile(r"^--\s*needs:\s*(.*)$")


def available() -> list[str]:
    """Names of all reference SQL files."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _read(name: str) -> tuple[list[tuple[str, str | None]], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    needs: list[tuple[str, str | None]] = []
    body_lines = []
    for line in text.splitlines():
        match = _NEEDS.match(line.strip())
        if match:
            for item in match.group(1).split(","):
                item = item.strip()
                if item:
                    dep, _, tag = item.partition("@")
                    needs.append((dep, tag or None))
        else:
            body_lines.append(line)
    return needs, "\n".join(body_lines).strip().rstrip(";")


def _cte_name(name: str, tag: str | None) -> str:
    return name if tag is None else f"{name}__{tag}"


def reference_sql(name: str, **params: str) -> str:
    """One DuckDB statement computing job ``name``; ``params`` override the defaults."""
    order: list[tuple[str, str | None]] = []
    seen: set[tuple[str, str | None]] = set()

    def visit(node: str, tag: str | None) -> None:
        if (node, tag) in seen:
            return
        seen.add((node, tag))
        needs, _ = _read(node)
        for dep, dep_tag in needs:
            visit(dep, dep_tag or tag)
        order.append((node, tag))

    visit(name, None)
    ctes = []
    for node, tag in order:
        needs, body = _read(node)
        values = {**DEFAULT_PARAMS, **params, **(TAG_PARAMS.get(tag, {}) if tag else {})}
        body = Template(body).safe_substitute(values)
        if tag in LOADED_BY:
            body = re.sub(
                rf"\b(FROM|JOIN) ({'|'.join(TABLES_BY_LOAD_TIME)})\b",
                rf"\1 (SELECT * FROM \2 WHERE sourcepopulateddate_ IS NULL OR sourcepopulateddate_ <= {LOADED_BY[tag]})",
                body,
            )
        for dep, dep_tag in needs:
            if dep_tag is None and tag is not None:
                body = re.sub(rf"\b{re.escape(dep)}\b", _cte_name(dep, tag), body)
        ctes.append(f"{_cte_name(node, tag)} AS (\n{body}\n)")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
