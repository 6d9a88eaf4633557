"""Jobs whose result no SQL states: checked by round trips, brute force and error bounds.

Rows built here are made up for the tests; each set includes odd rows (single-point
cells, constant heights, nulls, negative cells, repeated records).
"""

from __future__ import annotations

import math
import os
import re

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pointgrid.functions import codes, crs
from pointgrid.plans import batch as B
from pointgrid.plans import queries
from pointgrid.session import materialize
from pointgrid.sources import catalog as cat
from pointgrid.sources import points as pts
from pointgrid.sources.tables import Survey, table_path
from pointgrid.streaming import tiles as ST
from tests.conftest import assert_same_rows, survey


# GeoTIFF files ----------------------------------------------------------------------------


# Batch resume and streaming ------------------------------------------------------------------

def test_batch_products_writes_once_and_resumes(spark, tmp_path):
    root = survey("sf0.001")
    s = Survey(spark, root)
    out, status = str(tmp_path / "out"), str(tmp_path / "status")
    first = B.run_batch_products(spark, s.tile_files, s.point_records, out, status, start=0, end=6).toPandas()
    planned = B.batch_products(spark, s.tile_files, s.point_records, None, None, start=0, end=6).toPandas()
    key = ["tile_id", "ok", "error", "n_points", "n_cells"]
    assert (first[key].sort_values("tile_id").reset_index(drop=True)
            .equals(planned[key].sort_values("tile_id").reset_index(drop=True)))
    for t in first[first.ok].itertuples():
        folder, name = os.path.split(t.tile_id)
        stem = name.rsplit(".", 1)[0]
        for product in codes.ALL_PRODUCTS:
            assert os.path.exists(os.path.join(out, folder, f"{stem}_{product}.tif"))
    # A rerun of the same slice skips the finished tiles and retries only the failed ones;
    # a wider slice adds the new tiles.
    failed = set(first[~first.ok].tile_id)
    again = B.run_batch_products(spark, s.tile_files, s.point_records, out, status, start=0, end=6).toPandas()
    assert set(again.tile_id) == failed and not again.ok.any()
    more = B.run_batch_products(spark, s.tile_files, s.point_records, out, status, start=0, end=9).toPandas()
    assert len(more) == 3 + len(failed) and not set(more.tile_id) & set(first[first.ok].tile_id)


def test_batch_products_stopped_half_way_redoes_the_rest_only(spark, tmp_path, monkeypatch):
    s = Survey(spark, survey("sf0.001"))
    out, status = str(tmp_path / "out"), str(tmp_path / "status")
    write, calls = B.exports.write_rasters, []

    def failing(*args):
        calls.append(args)
        if len(calls) == 2:
            raise OSError("stopped by the test")
        return write(*args)

    monkeypatch.setattr(B.exports, "write_rasters", failing)
    run = lambda: B.run_batch_products(spark, s.tile_files, s.point_records, out, status, start=0, end=8, tiles_per_group=4)
    with pytest.raises(OSError):
        run()
    first = spark.read.parquet(status).toPandas()
    assert 0 < len(first) < 8
    rest = run().toPandas()
    assert not set(rest.tile_id) & set(first[first.ok].tile_id)
    assert len(set(rest.tile_id) | set(first.tile_id)) == 8


def test_a_growing_tile_gives_more_groups_not_larger_ones(spark):
    points = spark.range(0, 5_000_000, 50).select(F.lit("t").alias("tile_id"), F.col("id").alias("point_id"),
                                                  F.lit(1.0).alias("x"), F.lit(1.0).alias("y"))
    groups = points.groupBy(pts.index_range()).count().toPandas()
    assert len(groups) == 5 and groups["count"].max() <= (1 << 20) / 50 + 1
    assert pts.unique_points(points.union(points)).count() == 100_000


@pytest.mark.parametrize("name", ["streaming_tile_status"])
def test_streams_read_a_listing_folder(spark, tmp_path, name):
    root = survey("odd")
    for table in ("tile_files", "point_records"):
        spark.read.parquet(table_path(root, table)).repartition(3).write.parquet(table_path(str(tmp_path), table))
    got, want = (getattr(queries, name)(spark, r).toPandas() for r in (str(tmp_path), root))
    assert_same_rows(got, want)


def _write_listing(con, folder: str, name: str, where: str) -> None:
    """Copy the listing rows matching `where` into one new listing file (types kept)."""
    os.makedirs(folder, exist_ok=True)
    con.execute(f"COPY (SELECT * FROM listing WHERE {where}) TO '{os.path.join(folder, name)}' (FORMAT parquet)")


def test_incremental_products_restart_adds_each_tile_once(spark, tmp_path):
    root = survey("sf0.001")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW listing AS SELECT * FROM read_parquet('{table_path(root, 'tile_files')}')")
    paths_ = [r[0] for r in con.execute("SELECT DISTINCT path FROM listing ORDER BY path").fetchall()]
    middle = paths_[len(paths_) // 2]
    s = Survey(spark, root)
    feed, work = str(tmp_path / "feed"), str(tmp_path / "work")
    _write_listing(con, feed, "tile_files_1.parquet", f"path < '{middle}'")
    first = ST.incremental_products(spark, feed, s.point_records, work, 1.0).toPandas()
    # The second delivery repeats the first one's last path and adds the rest.
    _write_listing(con, feed, "tile_files_2.parquet", f"path >= '{paths_[len(paths_) // 2 - 1]}'")
    both = ST.incremental_products(spark, feed, s.point_records, work, 1.0).toPandas()
    assert both.tile_id.is_unique
    assert set(first.tile_id) <= set(both.tile_id)
    whole = B.batch_products(spark, s.tile_files, s.point_records, None, None).toPandas()
    merged = both.merge(whole, on="tile_id", suffixes=("", "_batch"))
    assert len(merged) == len(whole) == len(both)
    assert (merged.n_cells == merged.n_cells_batch).all()
    products = spark.read.parquet(f"{work}/products")
    assert products.groupBy("tile_id", "cx", "cy").count().filter("count > 1").count() == 0


# Height metrics ----------------------------------------------------------------------------

def _sample_stats(h: np.ndarray) -> dict:
    n = len(h)
    out = {"n": n, "zmax": h.max(), "zmean": h.mean(), "zmin": h.min(),
           "zsd": h.std(ddof=1) if n > 1 else None, "zskew": None, "zkurtosis": None}
    if n > 1 and h.std(ddof=1) > 0:
        s = h.std(ddof=1)
        d = h - h.mean()
        out["zskew"] = (d ** 3).mean() / s ** 3
        out["zkurtosis"] = (d ** 4).mean() / s ** 4 - 3
    for name, p in codes.QUANTILE_METRICS.items():
        out[name] = float(np.quantile(h, p))  # linear interpolation at rank (n - 1) p
    return out


def _knn_points():
    rng = np.random.default_rng(5)
    rows, pid = [], 0
    for tile, n_ground in (("g", 300), ("sparse", 4)):
        for _ in range(n_ground):
            rows.append((tile, pid, *np.round(rng.uniform(0, 60, 2), 2), float(np.round(rng.uniform(10, 12), 2)), 2))
            pid += 1
        for _ in range(80):
            rows.append((tile, pid, *np.round(rng.uniform(0, 60, 2), 2), float(np.round(rng.uniform(10, 30), 2)), 5))
            pid += 1
    rows.append(("g", pid, 25.0, 35.0, 11.0, 2))  # exactly on a cell centre
    return pd.DataFrame(rows, columns=["tile_id", "point_id", "x", "y", "z", "classification"])


def _brute_knn(pdf, res, k, rmax):
    out = {}
    for (tile, cx, cy), _ in pdf.groupby(["tile_id", pdf.x.floordiv(res).astype(int), pdf.y.floordiv(res).astype(int)]):
        g = pdf[(pdf.tile_id == tile) & pdf.classification.isin(codes.METRICS_GROUND_CLASSES)]
        tx, ty = (cx + 0.5) * res, (cy + 0.5) * res
        d2 = (g.x - tx) ** 2 + (g.y - ty) ** 2
        near = g.assign(d2=d2)[d2 <= rmax ** 2].sort_values(["d2", "point_id"]).head(k)
        if len(near) == 0:
            far = g.assign(d2=d2).sort_values(["d2", "point_id"]).head(1)
            out[(tile, cx, cy)] = (list(far.point_id), float(far.z.iloc[0]))
        elif (near.d2 == 0).any():
            out[(tile, cx, cy)] = (list(near.point_id), float(near[near.d2 == 0].z.iloc[0]))
        else:
            w = 1.0 / near.d2
            out[(tile, cx, cy)] = (list(near.point_id), float((near.z * w).sum() / w.sum()))
    return out


# Point filters and CRS ---------------------------------------------------------------------

def test_unknown_unit_and_layer_are_errors():
    with pytest.raises(ValueError):
        codes.unit_factor("yards")
    with pytest.raises(ValueError):
        codes.layer_class("trees")


def _meridian_arc(lat_deg: float) -> float:
    """Length of the WGS 84 meridian from the equator, by numerical integration."""
    a, f = crs.WGS84_A, crs.WGS84_F
    e2 = f * (2 - f)
    phi = np.linspace(0.0, math.radians(lat_deg), 200001)
    g = a * (1 - e2) / (1 - e2 * np.sin(phi) ** 2) ** 1.5
    return float(np.trapezoid(g, phi))


def test_utm_and_web_mercator_transforms(spark):
    lats = [0.0, 12.5, 37.0, 45.0, 60.0]
    pts_ = spark.createDataFrame([(-123.0, lat) for lat in lats], "x double, y double")
    utm = pts_.select(crs.transform("x", "y", F.lit(crs.GEOGRAPHIC), 32610).alias("p")).select("p.*").toPandas()
    for lat, r in zip(lats, utm.itertuples()):
        assert abs(r.x - 500000.0) < 1e-6
        assert abs(r.y - crs.UTM_K0 * _meridian_arc(lat)) < 0.005, (lat, r.y)

    # Points off the central meridian: UTM -> geographic -> UTM returns the same position,
    # and Web Mercator agrees with its closed form on the geographic position.
    rng = np.random.default_rng(9)
    xy = [(float(x), float(y)) for x, y in zip(rng.uniform(300000, 700000, 50), rng.uniform(3.5e6, 5.5e6, 50))]
    df = spark.createDataFrame(xy, "x double, y double")
    geo = df.select("x", "y", crs.transform("x", "y", F.lit(32610), crs.GEOGRAPHIC).alias("g"))
    back = geo.select("x", "y", "g", crs.transform("g.x", "g.y", F.lit(crs.GEOGRAPHIC), 32610).alias("u"),
                      crs.transform("x", "y", F.lit(32610), crs.WEB_MERCATOR).alias("m")).toPandas()
    for r in back.itertuples():
        assert abs(r.u["x"] - r.x) < 1e-3 and abs(r.u["y"] - r.y) < 1e-3
        lon, lat = math.radians(r.g["x"]), math.radians(r.g["y"])
        assert abs(r.m["x"] - crs.WGS84_A * lon) < 1e-6
        assert abs(r.m["y"] - crs.WGS84_A * math.log(math.tan(math.pi / 4 + lat / 2))) < 1e-6


def test_moving_points_takes_each_sine_of_the_series_once(spark):
    """Points of the next zone also arrive where a direct move from longitude and latitude puts them."""
    df = spark.createDataFrame([(-120.0 + i / 7, 30.0 + i) for i in range(20)], "x double, y double")
    next_zone = materialize(df.select(crs.transform("x", "y", F.lit(crs.GEOGRAPHIC), 32610).alias("direct"),
                                      crs.transform("x", "y", F.lit(crs.GEOGRAPHIC), 32611).alias("p"), F.lit(32611).alias("epsg")))
    moved = pts.reproject(next_zone.select("direct", "p.*", "epsg"), 32610)
    assert moved._jdf.queryExecution().optimizedPlan().toString().lower().count("sin(") < 40
    rows = moved.collect()
    assert len(rows) == 20
    assert all(abs(r.x - r.direct.x) < 1e-3 and abs(r.y - r.direct.y) < 1e-3 for r in rows)


def test_reproject_keeps_points_already_in_target(spark):
    df = spark.createDataFrame([("t", 1, 10.0, 20.0, 3.0, 3857), ("t", 2, 1.0, 1.0, 3.0, 2056)],
                               "tile_id string, point_id long, x double, y double, z double, epsg int")
    got = pts.reproject(df, crs.WEB_MERCATOR).toPandas()
    assert got[["point_id", "x", "y", "z"]].values.tolist() == [[1, 10.0, 20.0, 3.0]]


def test_tile_slice_orders_by_path_components(spark):
    paths_ = ["b/x.laz", "a-b/y.laz", "a/z.laz", "a/z.laz", "a.laz"]  # a/z.laz is listed twice
    tf = spark.createDataFrame([(p, None, None) for p in paths_], "path string, epsg int, crs_wkt string")
    got = [r.tile_id for r in cat.tile_slice(spark, tf, 0, None).orderBy("pos").collect()]
    assert got == ["a/z.laz", "a-b/y.laz", "a.laz", "b/x.laz"]
    assert [r.tile_id for r in cat.tile_slice(spark, tf, 1, 3).orderBy("pos").collect()] == got[1:3]


# Run log --------------------------------------------------------------------------------------

@pytest.mark.parametrize("accuracy", [10, 100, 10000])
def test_exact_median_matches_numpy(spark, accuracy):
    from pointgrid.operators.runlog import exact_median

    rng = np.random.default_rng(8)
    rows = [("hot", float(v)) for v in np.round(rng.exponential(30, 20000), 1)]  # a third-of-all-rows key
    rows += [("ties", 5.0)] * 7 + [("ties", 6.0)] * 3
    rows += [("one", 42.0), ("two", 1.0), ("two", 4.0)]
    rows += [("spread", float(v)) for v in rng.normal(0, 1e6, 999)]
    df = spark.createDataFrame(rows, "product string, seconds double")
    got = dict(exact_median(df, "product", "seconds", accuracy).collect())
    pdf = pd.DataFrame(rows, columns=["product", "seconds"])
    want = pdf.groupby("product").seconds.median().to_dict()  # linear at rank (n - 1) / 2
    assert got.keys() == want.keys()
    for k in want:
        assert math.isclose(got[k], want[k], rel_tol=1e-12, abs_tol=1e-12), (k, got[k], want[k])


# Other writing jobs ------------------------------------------------------------------------------


def test_point_table_and_quarantine_round_trip(spark, tmp_path):
    s = Survey(spark, survey("odd"))
    ingested = pts.point_ingest(s.tile_files, s.point_records)
    pts.write_point_table(ingested, str(tmp_path / "points"))
    back = spark.read.parquet(str(tmp_path / "points")).select(*ingested.columns)
    assert_same_rows(back.toPandas(), ingested.toPandas(), rtol=0, atol=0)

    pts.write_quarantine(s.point_records, s.class_codes, str(tmp_path / "quarantine"))
    q = spark.read.parquet(str(tmp_path / "quarantine"))
    summary = pts.unknown_class_summary(s.point_records, s.class_codes).toPandas()
    assert q.count() == q.select("tile_path", "record_index").distinct().count()
    per = q.groupBy("tile_path", "classification").count().toPandas()
    merged = per.merge(summary, on=["tile_path", "classification"])
    assert len(merged) == len(per) == len(summary) and (merged["count"] == merged.n_records).all()


def test_streaming_tile_status_restart_matches_batch(spark, tmp_path):
    root = survey("odd")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW listing AS SELECT * FROM read_parquet('{table_path(root, 'tile_files')}')")
    paths_ = [r[0] for r in con.execute("SELECT DISTINCT path FROM listing ORDER BY path").fetchall()]
    s = Survey(spark, root)
    feed, work = str(tmp_path / "feed"), str(tmp_path / "work")
    _write_listing(con, feed, "tile_files_1.parquet", f"path < '{paths_[10]}'")
    ST.streaming_tile_status(spark, feed, s.point_records, work)
    _write_listing(con, feed, "tile_files_2.parquet", f"path >= '{paths_[9]}'")  # repeats one path
    got = ST.streaming_tile_status(spark, feed, s.point_records, work).toPandas()
    want = queries.tile_status(spark, root).toPandas()
    assert got.tile_id.is_unique
    cols = ["tile_id", "ok", "error", "n_points"]
    assert (got[cols].sort_values("tile_id").reset_index(drop=True)
            .equals(want[cols].sort_values("tile_id").reset_index(drop=True)))


def test_class_bands_stack_land_cover_then_present_masks(spark):
    root = survey("sf0.001")
    bands = queries.class_bands(spark, root)
    index = queries.band_index(spark, root)
    cover = queries.land_cover(spark, root)
    masks = queries.presence_masks(spark, root)
    cell = ["tile_id", "cx", "cy"]
    # Every cell of a tile appears once in each of the tile's bands.
    want = (cover.groupBy("tile_id").count()
            .join(index.groupBy("tile_id").agg(F.first("n_bands").alias("n_bands")), "tile_id")
            .select("tile_id", (F.col("count") * F.col("n_bands")).alias("rows")))
    got = bands.groupBy("tile_id").agg(F.count("*").alias("rows"))
    assert want.exceptAll(got).count() == 0 and got.exceptAll(want).count() == 0
    assert bands.groupBy("tile_id", "band", *cell[1:]).count().filter("count > 1").count() == 0
    # Band 1 is land cover; each other band holds its class mask.
    one = bands.filter("band = 1").join(cover, cell)
    assert one.count() == cover.count()
    assert one.filter((F.col("value") != F.col("land_cover")) | (F.col("code") != 0)).count() == 0
    mask_of = F.coalesce(*[F.when(F.col("code") == c, F.col(f"m{c}")) for c in codes.BAND_CLASSES])
    rest = bands.filter("band > 1").join(masks, cell)
    assert rest.filter(F.col("value") != mask_of).count() == 0
    assert bands.join(index, ["tile_id", "code", "band"], "left_anti").count() == 0


def test_product_cells_of_a_tile_are_written_together(spark, tmp_path):
    cells = spark.range(9000).selectExpr("concat('t', id % 3) as tile_id", "id % 100 as cx", "id div 100 as cy").repartition(30)
    ST.write_by_tile(cells, str(tmp_path / "cells"))
    assert [len(list(tile.glob("*.parquet"))) for tile in (tmp_path / "cells").glob("tile_id=*")] == [1, 1, 1]
    assert spark.read.parquet(str(tmp_path / "cells")).count() == 9000
