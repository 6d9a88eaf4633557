"""Grid arithmetic as Column expressions.

Cells are addressed by integer (cx, cy) with cx = floor((x - origin_x) / res); cy grows
northward. A cell's centre is at (cx + 0.5) * res. Everything here is a JVM-side
expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def cell_index(coord: Column | str, res: float, origin: float = 0.0) -> Column:
    """Index of the cell containing `coord`; a point on an edge belongs to the higher cell."""
    c = F.col(coord) if isinstance(coord, str) else coord
    if origin:
        c = c - F.lit(float(origin))
    return F.floor(c / F.lit(float(res))).cast("long")


def cell_centre(index: Column | str, res: float, origin: float = 0.0) -> Column:
    """Map coordinate of the centre of cell `index`."""
    i = F.col(index) if isinstance(index, str) else index
    return (i.cast("double") + F.lit(0.5)) * F.lit(float(res)) + F.lit(float(origin))


def radius_offsets(radius_cells: float) -> list[tuple[int, int]]:
    """Cell offsets (dx, dy) that a point can reach within `radius_cells` cell widths.

    A point lies somewhere inside its own cell, so the closest it can get to the centre of
    the cell at offset dx is max(0, |dx| - 0.5) cells. Offsets whose closest approach is
    not strictly inside the radius can never pass the distance test and are left out:
    radius 2 gives the 21 offsets of a 5 x 5 block without its corners.
    """
    k = int(math.ceil(radius_cells + 0.5))
    out = []
    for dx in range(-k, k + 1):
        for dy in range(-k, k + 1):
            ax = max(0.0, abs(dx) - 0.5)
            ay = max(0.0, abs(dy) - 0.5)
            if ax * ax + ay * ay < radius_cells * radius_cells:
                out.append((dx, dy))
    return out


def offsets_column(offsets: list[tuple[int, int]]) -> Column:
    """Constant array<struct<dx, dy>> of offsets, for `inline` row expansion."""
    return F.array(*[F.struct(F.lit(dx).cast("long").alias("dx"), F.lit(dy).cast("long").alias("dy"))
                     for dx, dy in offsets])


def block_index(coord: Column | str, size: float) -> Column:
    """Index of the square block of side `size` containing `coord`."""
    c = F.col(coord) if isinstance(coord, str) else coord
    return F.floor(c / F.lit(float(size))).cast("long")
