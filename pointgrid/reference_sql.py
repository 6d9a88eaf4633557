"""Reference SQL kept beside the jobs it checks.

Each `<query>.sql` file in the package states, in plain DuckDB SQL over the survey tables
(views named tile_files, point_records, layer_rasters, raster_pixels, product_runs,
class_codes), the rows a job must return. The test suite runs both and compares them.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE_ROOT = Path(__file__).resolve().parent


def sql_files() -> dict[str, Path]:
    """Query name -> path of its reference SQL file."""
    return {p.stem: p for p in sorted(PACKAGE_ROOT.rglob("*.sql"))}


def load(name: str) -> str:
    return sql_files()[name].read_text()


def load_all() -> dict[str, str]:
    return {name: path.read_text() for name, path in sql_files().items()}
