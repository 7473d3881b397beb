"""Reference SQL that defines each query's expected result, independently of the Spark code.

Each package keeps these statements, written in DuckDB's dialect, in its `sql` folder. A statement reads the source
tables and may reference another statement by file name, as if it were a table.
"""

import re
from pathlib import Path


class SqlFiles:
    """Loads the library's SQL statements, plus those in `sql` folders under `other_roots`."""

    def __init__(self, *other_roots: Path):
        roots = (Path(__file__).parent, *other_roots)
        self._texts = {
            path.stem: path.read_text().strip()
            for root in roots
            for path in root.glob("*/sql/*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Return the named statement with its dependencies inlined as CTEs, so it needs only the source tables."""
        ctes = ",\n".join(
            f"{cte} AS (\n{self._texts[cte]}\n)"
            for cte in dict.fromkeys(self._needs(name))
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _needs(self, name: str) -> list[str]:
        referenced = [
            table
            for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", self._texts[name])
            if table in self
        ]
        return [
            *(dependency for table in referenced for dependency in self._needs(table)),
            name,
        ]
