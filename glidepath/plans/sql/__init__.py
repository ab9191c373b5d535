"""DuckDB reference SQL for queries whose result SQL can state exactly.

Each ``<query>.sql`` file computes a query's result from the raw tables,
registered as views under their table names. Its first line names the shared
CTE preludes it builds on (``-- uses: signals_base positions_base``); the
``*_base.sql`` files hold those preludes and are not queries themselves. The
SQL is an independent statement of the same rules, used by the tests.
"""

from __future__ import annotations

from importlib import resources

USES = "-- uses:"


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _continued(prelude: str) -> str:
    """A prelude that opens with WITH, continued as further CTEs of an earlier WITH."""
    lines = prelude.split("\n")
    for i, line in enumerate(lines):
        if line.startswith("WITH "):
            lines[i] = ", " + line[len("WITH "):]
            break
    return "\n".join(lines)


def compose(name: str) -> str:
    """The runnable SQL of one query: its preludes followed by its final SELECT."""
    body = _text(name)
    first, _, rest = body.partition("\n")
    if not first.startswith(USES):
        return body
    bases = first[len(USES):].split()
    parts = [_text(b) if i == 0 else _continued(_text(b)) for i, b in enumerate(bases)]
    return "\n".join([*parts, rest])


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text for every query file in this package."""
    names = sorted(
        e.name[:-4]
        for e in resources.files(__package__).iterdir()
        if e.name.endswith(".sql") and not e.name.endswith("_base.sql")
    )
    return {n: compose(n) for n in names}
