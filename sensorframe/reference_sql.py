"""Reference SQL of the queries whose result plain SQL can state.

Each ``<query>.sql`` file lies beside the module that implements the query
and reads the landed tables by name (``sensor_files``, ``acc_samples``,
``ppg_samples``, ``run_log``, ``model_versions``). They are written for
DuckDB and serve as an independent statement of what the Spark jobs return;
the test suite runs both and compares the results.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_FOLDERS = ("sources", "operators")


def all_statements() -> dict[str, str]:
    out: dict[str, str] = {}
    for folder in _FOLDERS:
        for path in sorted((_ROOT / folder).glob("*.sql")):
            out[path.stem] = path.read_text()
    return out


def statement(name: str) -> str:
    return all_statements()[name]
