"""Survey-wide objects and metrics against brute force: regions of cells, buildings, height statistics."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from pointgrid.operators.regions import connected_cells
from pointgrid.plans import queries as Q


def flood(cells):
    """First cell (lowest cy, then cx) of the region of each cell, by flood fill."""
    left, first = set(cells), {}
    for start in sorted(cells, key=lambda c: (c[1], c[0])):
        stack = [start] if start in left else []
        left.discard(start)
        while stack:
            x, y = stack.pop()
            first[x, y] = start
            near = {(x + i, y + j) for i in (-1, 0, 1) for j in (-1, 0, 1)} & left
            left -= near
            stack += near
    return first


def test_regions_match_flood_fill_across_blocks(spark):
    rng = np.random.default_rng(3)
    speckles = {(int(x), int(y)) for x, y in rng.integers(-30, 30, (1100, 2))}
    # A snake that runs through every block of its area, and one cell on its own.
    snake = {(100 + x, y) for y in range(0, 24, 2) for x in range(24)}
    snake |= {(100 + (23 if y % 4 == 1 else 0), y) for y in range(1, 23, 2)}
    cells = speckles | snake | {(500, -500)}
    frame = spark.createDataFrame([(x, y, 1.0) for x, y in cells], "cx long, cy long, chm double")
    got = {(r.cx, r.cy): (r.first_cx, r.first_cy) for r in connected_cells(frame, block=8).collect()}
    assert got == flood(cells)
    assert connected_cells(frame.limit(0), block=8).count() == 0


def test_buildings_hold_every_building_cell_once(spark, sf0001):
    roofs = Q.survey_land_cover(spark, sf0001).filter("land_cover = 6").join(
        Q.survey_canopy_height(spark, sf0001), ["cx", "cy"], "left").toPandas()
    first = flood(set(zip(roofs.cx.tolist(), roofs.cy.tolist())))
    roofs["first"] = [first[c] for c in zip(roofs.cx.tolist(), roofs.cy.tolist())]
    want = roofs.groupby("first").chm.agg(["size", "max", "mean"])
    got = Q.survey_buildings(spark, sf0001).toPandas().set_index(["cx", "cy"])
    assert len(got) == len(want) > 0
    for cell, row in want.iterrows():
        b = got.loc[cell]
        assert b.n_cells == b.area == row["size"]
        assert [b.max_chm, b.mean_chm] == pytest.approx([row["max"], row["mean"]], nan_ok=True)
