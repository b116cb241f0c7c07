"""Reference SQL of the jobs, written independently for DuckDB over the raw tables.

Each ``<job>.sql`` states what the job of the same name returns, reading the
raw inputs as views named ``modem_usage``, ``channel_util``,
``segment_topology``, ``site_map`` and ``subscriber_forecast``. A line
``-- with name`` at the top of a file makes the result of ``name.sql``
available to it as a (materialised) common table expression of that name;
files whose name starts with ``_`` are such shared steps, not jobs. The tests compare
every job with its SQL.
"""

from __future__ import annotations

import re
from importlib import resources

_WITH = re.compile(r"^--\s*with\s+(\w+)\s*$", re.MULTILINE)


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql") and not p.name.startswith("_")
    )


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def _body(name: str) -> str:
    """The statement of ``name`` without its include lines and leading comments."""
    lines = _WITH.sub("", _text(name)).strip().splitlines()
    while lines and (not lines[0].strip() or lines[0].lstrip().startswith("--")):
        lines.pop(0)
    return "\n".join(lines).strip().rstrip(";")


def load(name: str) -> str:
    """The SQL of ``name`` with the results it builds on inlined as common table expressions."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _WITH.findall(_text(n)):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    body = _body(name)
    if not order:
        return body
    ctes = ",\n".join(f"{dep} AS MATERIALIZED (\n{_body(dep)}\n)" for dep in order)
    if body.upper().startswith("WITH RECURSIVE"):
        return "WITH RECURSIVE " + ctes + ",\n" + body[len("WITH RECURSIVE"):].lstrip()
    if body.upper().startswith("WITH"):
        return "WITH " + ctes + ",\n" + body[4:].lstrip()
    return "WITH " + ctes + "\n" + body
