"""What the jobs return, stated a second time in DuckDB's SQL, so that tests can hold each job against it.

A statement lives in the ``sql`` folder beside the code it describes. It reads the feeds as views under their names,
and a ``-- uses:`` line names the other statements it builds on.
"""

import re
from collections.abc import Iterator
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Whether SQL can state the result called ``name``. Models and sketches have no statement."""
    return name in _SQL_FILES


def build_statement(name: str) -> str:
    """One runnable query for ``name``, with everything it builds on."""
    steps = ",\n".join(
        f"{step} AS (\n{_SQL_FILES[step].read_text()})"
        for step in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {steps}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> Iterator[str]:
    for line in re.findall(
        r"^-- uses: (.*)$", _SQL_FILES[name].read_text(), re.MULTILINE
    ):
        for used in line.split(", "):
            yield from _resolve_dependencies(used)
    yield name
