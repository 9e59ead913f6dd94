"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each package stores them in its ``sql`` directory, one file per result. They favor clarity over scalability, and the
tests compare the output of the Spark jobs against them.

A file declares its dependencies in ``-- uses:`` lines. To evaluate another definition against different inputs, it
defines those inputs in its own ``WITH`` clause, lists them in a ``-- replaces:`` line and references ``${definition}``.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def definitions() -> dict[str, str]:
    """Return the SQL text of every definition, keyed by name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def _parse_header_list(name: str, header: str) -> list[str]:
    lines = re.findall(rf"^-- {header}: (.+)$", definitions()[name], re.MULTILINE)
    return [entry for line in lines for entry in line.split(", ")]


def _expand_definition(name: str) -> str:
    return re.sub(
        r"\$\{(\w+)}",
        lambda match: build_standalone_sql(
            match[1], _parse_header_list(name, "replaces")
        ),
        definitions()[name],
    )


def build_standalone_sql(name: str, provided: Collection[str] = ()) -> str:
    """Build one statement for ``name``, inlining as CTEs all dependencies except base tables and ``provided``."""
    graph, pending = {}, [name]
    while pending:
        node = pending.pop()
        graph[node] = [
            dependency
            for dependency in _parse_header_list(node, "uses")
            if dependency not in provided
        ]
        pending += graph[node]
    ctes = (
        f"{node} AS (\n{_expand_definition(node)})"
        for node in TopologicalSorter(graph).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
