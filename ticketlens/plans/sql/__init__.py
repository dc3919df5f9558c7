"""Expected-result SQL (DuckDB dialect) stating what several queries return.

Each ``<name>.sql`` file computes the same result as the job of that name directly from the
raw tables, registered as views under their table names. Tests compare the Spark jobs with
these statements.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The text of ``<name>.sql`` without its leading comment lines."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
