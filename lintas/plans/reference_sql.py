"""DuckDB statements that state what some jobs return, used to test them.

Each statement reads the raw tables registered as views under their own
names.  Files named ``_<part>.sql`` hold shared common table expressions that
statements include with ``{{<part>}}``.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).resolve().parent


def _load() -> dict[str, str]:
    parts = {p.stem[1:]: p.read_text().strip() for p in _SQL_DIR.glob("_*.sql")}
    out = {}
    for path in sorted(_SQL_DIR.glob("[!_]*.sql")):
        text = path.read_text()
        for name, part in parts.items():
            text = text.replace("{{" + name + "}}", part)
        out[path.stem] = text
    return out


REFERENCE_SQL: dict[str, str] = _load()
