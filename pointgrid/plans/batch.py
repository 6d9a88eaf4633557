"""Batch elevation-product job over a survey folder: slice, resume, products, status.

Order of work for one run:

1. catalogue -> slice by path order -> skip tiles already finished with these parameters
   (in the run log, or in this job's own status table);
2. judge the remaining tiles (first failing check, including an unsupported CRS);
3. group by group of tiles, grid and fill the good ones and write their four products;
4. after each group's products, append one status row per tile of the group, carrying the
   parameter hash, so a run stopped half-way redoes one group and those not yet begun.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointgrid.operators import landcover as lc
from pointgrid.operators import runlog
from pointgrid.plans import products as PR
from pointgrid.session import ensure_checkpoint_dir, materialize, read_if_exists
from pointgrid.sinks import exports
from pointgrid.sources import catalog as cat

GRIDDING_EPSG = (32610,)
TILES_PER_GROUP = 500
STATUS_COLUMNS = ("tile_id", "ok", "error", "n_points", "n_cells")


def params_hash(res: float, unit: str, epsg: int | None) -> str:
    """Stable hash of the parameters that change product content."""
    text = f"res={float(res)!r};unit={unit};epsg={epsg}"
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def selected_tiles(spark: SparkSession, tile_files: DataFrame, product_runs: DataFrame | None,
                   params: str | None, start: int | None = None, end: int | None = None,
                   done: DataFrame | None = None) -> DataFrame:
    """Tiles to process: the slice first, then those not finished with `params`."""
    tiles = cat.tile_slice(spark, tile_files, start, end).select("tile_id")
    if product_runs is not None and params is not None:
        tiles = tiles.join(runlog.finished_tiles(product_runs, params), "tile_id", "left_anti")
    if done is not None:
        tiles = tiles.join(done.select("tile_id"), "tile_id", "left_anti")
    return tiles


def product_status(tile_files: DataFrame, point_records: DataFrame, tiles: DataFrame,
                   cells: DataFrame) -> DataFrame:
    """Status rows of the processed tiles with the number of product cells each produced."""
    checks = (cat.tile_checks(tile_files, point_records, required_epsg=GRIDDING_EPSG)
              .join(tiles, "tile_id", "left_semi"))
    return with_cell_counts(checks, cells)


def with_cell_counts(checks: DataFrame, cells: DataFrame) -> DataFrame:
    n = cells.groupBy("tile_id").agg(F.count("*").alias("n_cells"))
    return (checks.join(n, "tile_id", "left")
            .select("tile_id", "ok", "error", "n_points",
                    F.when(F.col("ok"), F.coalesce(F.col("n_cells"), F.lit(0))).otherwise(F.lit(0))
                    .cast("long").alias("n_cells")))


def batch_products(spark: SparkSession, tile_files: DataFrame, point_records: DataFrame,
                   product_runs: DataFrame | None, params: str | None, res: float = 1.0, unit: str = "m",
                   start: int | None = None, end: int | None = None) -> DataFrame:
    """Status of a batch run computed without writing: one row per selected tile."""
    tiles = selected_tiles(spark, tile_files, product_runs, params, start, end)
    good = (cat.tile_checks(tile_files, point_records, required_epsg=GRIDDING_EPSG, distinct=False)
            .filter("ok").join(tiles, "tile_id", "left_semi").select("tile_id"))
    p = PR.gridding_points(tile_files, point_records, unit=unit, epsg=GRIDDING_EPSG, unique=False)
    cells = PR.elevation_products(p.join(good, "tile_id", "left_semi"), res)
    return product_status(tile_files, point_records, tiles, cells)


def run_batch_products(spark: SparkSession, tile_files: DataFrame, point_records: DataFrame,
                       out_root: str, status_path: str, product_runs: DataFrame | None = None,
                       res: float = 1.0, unit: str = "m", start: int | None = None,
                       end: int | None = None, tiles_per_group: int = TILES_PER_GROUP) -> DataFrame:
    """Whole batch job: write the products of the selected good tiles and their status.

    Rasters go to `out_root` mirroring the tile folders. The status table at `status_path`
    is Parquet, appended after each group of about `tiles_per_group` tiles. Returns the
    status rows of this run.
    """
    ensure_checkpoint_dir(spark)
    params = params_hash(res, unit, None)
    done = None
    prior = read_if_exists(spark, status_path)
    if prior is not None:
        done = prior.filter(F.col("ok") & (F.col("params_hash") == params)).select("tile_id")
    selected = selected_tiles(spark, tile_files, product_runs, params, start, end, done)
    tiles = materialize(selected.select("tile_id"), "batch-tiles")
    groups = max(1, -(-tiles.count() // tiles_per_group))
    written = []
    for k in range(groups):
        group = tiles.filter(F.pmod(F.xxhash64("tile_id"), F.lit(groups)) == k)
        status = materialize(write_group(tile_files, point_records, group, out_root, res, unit), "batch-status")
        status.withColumn("params_hash", F.lit(params)).write.mode("append").parquet(status_path)
        written.append(status)
    return reduce(DataFrame.unionByName, written).select(*STATUS_COLUMNS)


def write_group(tile_files: DataFrame, point_records: DataFrame, tiles: DataFrame, out_root: str, res: float,
                unit: str) -> DataFrame:
    """Write the products of the good ones among `tiles`; a status row per tile, also if a file can't be written."""
    checks = materialize(cat.tile_checks(tile_files, point_records, required_epsg=GRIDDING_EPSG)
                         .join(tiles, "tile_id", "left_semi"), "batch-checks")
    good = checks.filter("ok").select("tile_id")
    p = PR.gridding_points(tile_files, point_records, unit=unit, epsg=GRIDDING_EPSG, unique=False)
    cells = materialize(PR.product_cells(PR.elevation_layers(p.join(good, "tile_id", "left_semi"), res)),
                        "batch-cells")
    catalog = cat.catalog_files(tile_files)
    crs = cat.tile_crs(tile_files)
    rasters = materialize(exports.write_rasters(cells, catalog, crs, out_root, res), "written-rasters")
    index = materialize(lc.band_index(lc.band_presence(cells)), "band-index")
    maps = materialize(exports.write_cell_classes(cells, index, catalog, crs, out_root, res), "written-maps")
    return exports.with_write_errors(with_cell_counts(checks, cells), exports.failed_writes(rasters, maps))
