"""The nearest search against an all-pairs NumPy brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from pointgrid.operators import landcover as lc
from pointgrid.operators import nearest, surfaces
from pointgrid.operators.nearest import nearest_search
from pointgrid.plans import products


def _grid_layers(rng, tile, x0, y0, w, h, p_value):
    xs, ys = np.meshgrid(np.arange(x0, x0 + w), np.arange(y0, y0 + h))
    xs, ys = xs.ravel(), ys.ravel()
    vals = np.where(rng.random(xs.size) < p_value, np.round(rng.random(xs.size) * 100, 3), np.nan)
    return pd.DataFrame({"tile_id": tile, "cx": xs.astype("int64"), "cy": ys.astype("int64"), "dtm": vals})


def _brute_fill(pdf):
    out = {}
    for tile, g in pdf.groupby("tile_id"):
        don = g[g.dtm.notna()]
        for r in g.itertuples():
            if not np.isnan(r.dtm):
                out[(tile, r.cx, r.cy)] = (r.dtm, 0)
            elif len(don) == 0:
                out[(tile, r.cx, r.cy)] = (None, None)
            else:
                d2 = (don.cx.to_numpy() - r.cx) ** 2 + (don.cy.to_numpy() - r.cy) ** 2
                order = np.lexsort((don.cx.to_numpy(), don.cy.to_numpy(), d2))
                best = order[0]
                out[(tile, r.cx, r.cy)] = (don.dtm.to_numpy()[best], int(d2[best]))
    return out


def test_fill_nearest_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    parts = [
        _grid_layers(rng, "sparse", -40, -25, 60, 45, 0.03),   # large gaps, negative cells
        _grid_layers(rng, "dense", 1000, 2000, 40, 30, 0.6),   # many ties at distance 1
        _grid_layers(rng, "lake", 0, 0, 70, 70, 0.0),          # no donor at all
    ]
    lake_edge = _grid_layers(rng, "edge", 0, 0, 90, 90, 0.0)
    lake_edge.loc[(lake_edge.cx == 0) & (lake_edge.cy % 17 == 0), "dtm"] = 5.0  # far donors only
    # Symmetric donors make exact distance ties resolved by the lowest cy, then cx.
    tie = _grid_layers(rng, "tie", 0, 0, 11, 11, 0.0)
    for (x, y, v) in ((0, 5, 1.0), (10, 5, 2.0), (5, 0, 3.0), (5, 10, 4.0)):
        tie.loc[(tie.cx == x) & (tie.cy == y), "dtm"] = v
    pdf = pd.concat(parts + [lake_edge, tie], ignore_index=True)
    layers = spark.createDataFrame(pdf, "tile_id string, cx long, cy long, dtm double")
    got = lc.fill_nearest(layers).toPandas()
    want = _brute_fill(pdf)
    assert len(got) == len(pdf)
    for r in got.itertuples():
        v, d2 = want[(r.tile_id, r.cx, r.cy)]
        if v is None:
            assert pd.isna(r.filled) and pd.isna(r.d2)
        else:
            assert r.filled == v and r.d2 == d2, (r, v, d2)
    centre = got[(got.tile_id == "tie") & (got.cx == 5) & (got.cy == 5)].iloc[0]
    assert centre.filled == 3.0  # lowest cy among the four donors at distance 5


def test_float_nearest_search_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    t = pd.DataFrame({"g": rng.integers(0, 3, 300), "tid": np.arange(300),
                      "tx": rng.random(300) * 500 - 250, "ty": rng.random(300) * 500})
    d = pd.DataFrame({"g": rng.integers(0, 2, 120), "px": rng.random(120) * 400, "py": rng.random(120) * 400,
                      "pid": np.arange(120), "z": rng.random(120)})
    # A donor duplicated at the same place but a higher id must lose the tie.
    d = pd.concat([d, d.iloc[:5].assign(pid=d.pid.iloc[:5] + 1000, z=-1.0)], ignore_index=True)
    targets = spark.createDataFrame(t, "g long, tid long, tx double, ty double")
    donors = spark.createDataFrame(d, "g long, px double, py double, pid long, z double")
    got = nearest_search(targets, donors, keys=("g",), target_id=("tid",), target_xy=("tx", "ty"),
                         donor_xy=("px", "py"), order=("pid",), payload=("z",), block=10.0).toPandas()
    got = got.set_index("tid")
    for r in t.itertuples():
        dd = d[d.g == r.g]
        if dd.empty:
            assert r.tid not in got.index
            continue
        d2 = (dd.px.to_numpy() - r.tx) ** 2 + (dd.py.to_numpy() - r.ty) ** 2
        best = np.lexsort((dd.pid.to_numpy(), d2))[0]
        assert got.loc[r.tid, "z"] == dd.z.to_numpy()[best]
        assert abs(got.loc[r.tid, "d2"] - d2[best]) < 1e-6


def test_seamless_grid_fill_matches_brute_force(spark):
    """With no grouping key the whole survey is one grid: donors of any tile fill a gap."""
    rng = np.random.default_rng(21)
    a = _grid_layers(rng, "a", 0, 0, 50, 40, 0.04)
    b = _grid_layers(rng, "b", 45, 30, 40, 50, 0.0)  # no terrain of its own, overlaps a
    pdf = pd.concat([a, b]).drop_duplicates(["cx", "cy"]).assign(tile_id="survey")
    layers = spark.createDataFrame(pdf[["cx", "cy", "dtm"]], "cx long, cy long, dtm double")
    got = lc.fill_nearest(layers, by=()).toPandas()
    want = _brute_fill(pdf)
    assert len(got) == len(pdf)
    for r in got.itertuples():
        v, d2 = want[("survey", r.cx, r.cy)]
        assert r.filled == v and r.d2 == d2, (r, v, d2)


def test_wider_gaps_leave_as_few_donors_to_compare(spark):
    """Blocks of targets off a long slanted shore keep the donors opposite them, however far it is."""
    shore = spark.range(-4000, 4000).select(F.col("id").alias("_dx"), F.floor(F.col("id") / 3).alias("_dy"))
    donors = shore.select("*", F.shiftright("_dx", 3).alias("_du"), F.shiftright("_dy", 3).alias("_dv"))
    cells = spark.range(64).select((F.col("id") % 8).alias("x"), F.floor(F.col("id") / 8).alias("y"))
    kept = []
    for away in (80, 2400):
        side = cells.select(F.col("x").alias("_tx0"), F.col("x").alias("_tx1"), (F.col("y") + away).alias("_ty0"),
                            (F.col("y") + away).alias("_ty1"), F.lit(0).alias("_tu"), F.lit(away // 8).alias("_tv"))
        box = donors.select(F.col("_dx").alias("_dx0"), F.col("_dx").alias("_dx1"), F.col("_dy").alias("_dy0"),
                            F.col("_dy").alias("_dy1"), "_du", "_dv")
        pairs = nearest.block_pairs(nearest.boxes(side, [], "_t", 0), nearest.boxes(box, [], "_d", 0), [])
        kept.append(nearest.rivals(pairs, donors, []).count())
    assert 0 < kept[1] <= kept[0] + 4 <= 40


def test_gaps_narrower_and_wider_than_the_near_search_are_filled_alike(spark):
    """Donors stand at both ends of a strip that crosses the edge of a square of cells; ties go to the lower y, then x."""
    strip = pd.DataFrame([("t", x, y) for x in range(400, 640) for y in range(-2, 3)], columns=["tile_id", "cx", "cy"])
    value = strip.cx * 10.0 + strip.cy
    strip["dtm"] = value.where(strip.cx.isin([400, 639]) | ((strip.cx % 40 == 0) & (strip.cx > 560) & (strip.cy != 0)))
    got = lc.fill_nearest(spark.createDataFrame(strip, "tile_id string, cx long, cy long, dtm double")).toPandas()
    want = _brute_fill(strip)
    assert len(got) == len(strip) and got.d2.max() > nearest.NEAR ** 2
    for r in got.itertuples():
        assert (r.filled, r.d2) == want[("t", r.cx, r.cy)]


def test_tasks_grow_with_the_cells_of_the_grid(spark, monkeypatch):
    """A few points may span a large grid: its cells count, not only the points."""
    monkeypatch.setattr(surfaces, "ROWS_PER_TASK", 100)
    corners = spark.createDataFrame([("t", 1, 0.5, 0.5, 1.0, 2), ("t", 2, 99.5, 99.5, 1.0, 2)],
                                    "tile_id string, point_id long, x double, y double, z double, classification short")
    assert products.elevation_layers(corners).rdd.getNumPartitions() >= 100


def test_more_cells_are_filled_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(surfaces, "ROWS_PER_TASK", 1)
    layers = _grid_layers(np.random.default_rng(3), "t", 0, 0, 8, 5, 0.5)
    filled = lc.fill_nearest(spark.createDataFrame(layers, "tile_id string, cx long, cy long, dtm double"))
    assert filled.rdd.getNumPartitions() == len(layers)
