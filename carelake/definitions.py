"""Reference SQL implementations of the exact queries, used by the tests to verify results.

Each is a DuckDB SQL file, `sql/<name>.sql`, next to the code it describes. It reads the tables in a
data directory and uses the dates in `carelake.defaults`. The SQL favours clarity over scalability.
`{{name}}` includes another SQL file, and `{{name a=b}}` includes it with file `b` substituted
wherever it would use file `a`.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE = re.compile(r"\{\{([\w =]+)\}\}")


def names() -> set[str]:
    return set(_files())


def render_sql(name: str, **overrides: str) -> str:
    """Return the named SQL statement with all includes expanded recursively."""

    def expand_include(match: re.Match) -> str:
        include_name, *pairs = match[1].split()
        return "\n" + render_sql(
            include_name, **overrides, **dict(pair.split("=") for pair in pairs)
        )

    return _INCLUDE.sub(
        expand_include, _files()[overrides.get(name, name)].read_text(encoding="utf-8")
    )


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
