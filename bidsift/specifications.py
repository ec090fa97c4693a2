"""Reference SQL that defines the expected query results, used to test the Spark implementations.

Statements are stored in ``sql/<name>.sql`` next to the code, use the DuckDB dialect and favour clarity over
scale. A statement references others by name and declares these dependencies on a ``-- needs:`` line.
"""

from __future__ import annotations

from pathlib import Path

_DEPENDENCY_PREFIX = "-- needs:"


class Specifications:
    """SQL statements loaded recursively from this package and any extra directories."""

    def __init__(self, *extra_dirs: Path) -> None:
        files = (
            file
            for directory in (Path(__file__).parent, *extra_dirs)
            for file in directory.rglob("*.sql")
        )
        self.texts = {file.stem: file.read_text(encoding="utf-8") for file in files}

    def __contains__(self, name: str) -> bool:
        return name in self.texts

    def needs(self, name: str) -> list[str]:
        """Return the statement's direct and transitive dependencies in topological order."""
        lines = (
            line.removeprefix(_DEPENDENCY_PREFIX)
            for line in self.texts[name].splitlines()
            if line.startswith(_DEPENDENCY_PREFIX)
        )
        direct_deps = [dep.strip() for line in lines for dep in line.split(",")]
        return list(
            dict.fromkeys(
                dep
                for direct_dep in direct_deps
                for dep in (*self.needs(direct_dep), direct_dep)
            )
        )

    def statement(self, name: str) -> str:
        """Build a self-contained query over the raw tables, with its dependencies inlined as CTEs."""
        ctes = (
            f"{cte_name} AS (\n{self.texts[cte_name]})"
            for cte_name in (*self.needs(name), name)
        )
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
