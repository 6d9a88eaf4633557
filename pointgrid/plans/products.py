"""Elevation products: points to surface, filled terrain, canopy height and land cover.

Plan shape per survey (by tile, or one seamless grid with by=()):

    decoded points -> filter (noise, CRS, class) -> unit conversion
      -> with the dense grid of the ground extent, dealt to blocks of cells   [shuffle: points]
      -> de-duplication, offset expansion
      -> one aggregation for all twelve layers
      -> checkpoint -> projections (masks, coverage, land cover)
      -> gap fill by blocks                      [small shuffles per level]
      -> join fill back, canopy height

No intermediate rasters are written and the points are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointgrid.functions import codes, crs
from pointgrid.operators import landcover as lc
from pointgrid.operators.regions import connected_cells
from pointgrid.operators.surfaces import (DEFAULT_RADIUS_FACTOR, cell_ranges, layer_aggregates, reach,
                                          reach_in_blocks, tasks_for)
from pointgrid.session import ensure_checkpoint_dir, materialize
from pointgrid.sources import catalog as cat
from pointgrid.sources import points as pts

LAYER_TABLE_COLUMNS = ("dsm", "dtm") + codes.CLASS_LAYERS
PRODUCT_COLUMNS = ("dsm", "dtm", "coverage", "dtm_filled", "chm", "land_cover")


def gridding_points(tile_files: DataFrame, point_records: DataFrame, unit: str = "m",
                    epsg: tuple[int, ...] | None = (32610,), target: int | None = None,
                    noise: bool = False, unique: bool = True) -> DataFrame:
    """Decoded points ready for gridding: noise dropped, CRS chosen, heights in metres.

    Filters come before the de-duplication shuffle so that dropped points are never moved.
    With `target`, points of every supported CRS are reprojected first (so `epsg` limits
    the sources); without it, only tiles whose CRS is in `epsg` are kept, in their own CRS.
    """
    p = pts.decode_records(tile_files, point_records).select(
        "tile_id", "point_id", "x", "y", "z", "classification", "epsg")
    if not noise:
        p = pts.drop_noise(p)
    if epsg is not None:
        p = p.filter(F.col("epsg").isin(*epsg))
    if target is not None:
        p = pts.reproject(p, target)
    p = pts.convert_units(p, unit)
    return pts.unique_points(p) if unique else p


def elevation_layers(points: DataFrame, res: float = 1.0, radius_factor: float = DEFAULT_RADIUS_FACTOR,
                     by=("tile_id",), repeats: bool = True) -> DataFrame:
    """All twelve layers on each group's grid, cropped to the extent of its ground points.

    The grid is every cell between the cells of the minimum and maximum ground x and y,
    including cells no point reaches; groups without ground give no rows. The grid rows
    carry an in-grid marker and go into the same aggregation as the point
    expansion: a cell is kept when a grid row reached its group. So neither filling in
    empty cells nor cropping needs a join. Points and grid are dealt out once, by blocks of
    cells, to a number of tasks that grows with them, and each block is aggregated where it is.

    With `repeats`, `points` may still hold repeated records: they are removed here for
    the gridding, while the extent is taken from the points as given, since a repeat
    cannot move a minimum or maximum.
    """
    k = list(by)
    ground = F.col("classification").isin(*codes.PRODUCT_GROUND_CLASSES)
    extent = points.select(*k, *[F.when(ground, F.col(c)).alias(c) for c in "xy"])
    ranges = materialize(cell_ranges(extent, res, by, count="points"), "cell-ranges")
    # null for groups without ground, which have no grid
    cells = F.coalesce((F.col("cx1") - F.col("cx0") + 1) * (F.col("cy1") - F.col("cy0") + 1), F.lit(0))
    total = ranges.agg(F.sum(F.col("points") + cells)).first()[0] or 0
    rows = reach_in_blocks(points, tasks_for(points.sparkSession, total), res, radius_factor, by, ranges.where("cx0 is not null").drop("points"), repeats)
    agg = layer_aggregates(rows, (*by, "_bx", "_by"), layers=codes.ALL_LAYERS, extra=[F.max("_in").alias("_in")])
    return agg.filter(F.col("_in") == 1).select(*k, "cx", "cy", *LAYER_TABLE_COLUMNS)


def product_cells(layers: DataFrame, by=("tile_id",), block: int = 8) -> DataFrame:
    """Layers plus masks, coverage, filled and masked terrain, canopy height and land cover.

    The layer table is checkpointed first: the gap fill reads it several times, and the checkpoint keeps those reads from recomputing the gridding.
    """
    ensure_checkpoint_dir(layers.sparkSession)
    keys = list(by) + ["cx", "cy"]
    cov = materialize(lc.with_coverage(layers), "layers")
    found = lc.gap_values(cov, by=by, only_covered=True, block=block)
    filled = F.coalesce(F.col("dtm"), F.col("value"))
    tasks = tasks_for(cov.sparkSession, cov.count())
    return (cov.repartition(tasks, *keys).join(found.select(*keys, "value").repartition(tasks, *keys), keys, "left")
            .withColumn("dtm_filled", F.when(F.col("coverage") != 0, filled))
            .withColumn("chm", F.col("dsm") - F.col("dtm_filled"))
            .withColumn("land_cover", lc.land_cover_column())
            .drop("value"))


def elevation_products(points: DataFrame, res: float = 1.0, radius_factor: float = DEFAULT_RADIUS_FACTOR,
                       by=("tile_id",)) -> DataFrame:
    """Per cell: dsm, raw dtm, coverage, filled masked dtm, chm and land-cover code."""
    cells = product_cells(elevation_layers(points, res, radius_factor, by), by)
    return cells.select(*by, "cx", "cy", *PRODUCT_COLUMNS)


def product_tiles(tile_files: DataFrame, point_records: DataFrame, epsg=(32610,)) -> DataFrame:
    """Tiles fit for elevation products: they pass every check and are in a gridding CRS."""
    return (cat.tile_checks(tile_files, point_records, required_epsg=epsg, distinct=False)
            .filter("ok").select("tile_id"))


def land_cover_area(products: DataFrame, res: float = 1.0) -> DataFrame:
    """Cells, area and share of each land-cover code per tile."""
    per = products.groupBy("tile_id", "land_cover").agg(F.count("*").alias("n_cells"))
    # At most seven codes per tile: the window groups are bounded.
    total = F.sum("n_cells").over(Window.partitionBy("tile_id"))
    return per.select("tile_id", "land_cover", "n_cells",
                      (F.col("n_cells") * F.lit(float(res) ** 2)).alias("area"),
                      (F.col("n_cells") / total).alias("share"))


def canopy_summary(chm: DataFrame, cover_height: float = codes.CANOPY_COVER_HEIGHT) -> DataFrame:
    """Canopy height statistics per tile."""
    return chm.groupBy("tile_id").agg(
        F.count("*").alias("n_cells"),
        F.avg("chm").alias("mean_chm"),
        F.max("chm").alias("max_chm"),
        F.min("chm").alias("min_chm"),
        F.avg((F.col("chm") >= F.lit(cover_height)).cast("double")).alias("cover"),
        F.count_if(F.col("chm") < 0).alias("n_negative"))


def survey_surface_model(points: DataFrame, res: float = 1.0,
                         radius_factor: float = DEFAULT_RADIUS_FACTOR) -> DataFrame:
    """Surface model on one survey grid; overlapping tiles merge, n_tiles counts contributors."""
    r = reach(points, res, radius_factor, keep=("tile_id", "z"))
    return r.groupBy("cx", "cy").agg(F.max("z").alias("dsm"), F.count_distinct("tile_id").alias("n_tiles"))


def survey_terrain_cells(points: DataFrame, res: float = 1.0, radius_factor: float = DEFAULT_RADIUS_FACTOR,
                         block: int = 8) -> DataFrame:
    """Survey grid of cells with a surface: layers, coverage and gap-filled masked terrain.

    Gaps are filled from the nearest survey cell with raw terrain, whichever tile gave it.
    """
    ensure_checkpoint_dir(points.sparkSession)
    r = reach(points, res, radius_factor, keep=("tile_id", "point_id", "z", "classification"))
    layers = layer_aggregates(r, by=(), layers=codes.ALL_LAYERS).filter(F.col("dsm").isNotNull())
    cov = materialize(lc.with_coverage(layers), "layers")
    found = lc.gap_values(cov, by=(), only_covered=True, block=block)
    return (cov.join(found.select("cx", "cy", "value"), ["cx", "cy"], "left")
            .withColumn("dtm_filled", F.when(F.col("coverage") != 0, F.coalesce(F.col("dtm"), F.col("value"))))
            .drop("value"))


def survey_terrain(points: DataFrame, res: float = 1.0, radius_factor: float = DEFAULT_RADIUS_FACTOR) -> DataFrame:
    return survey_terrain_cells(points, res, radius_factor).select("cx", "cy", "dtm", "coverage", "dtm_filled")


def survey_canopy_height(points: DataFrame, res: float = 1.0,
                         radius_factor: float = DEFAULT_RADIUS_FACTOR) -> DataFrame:
    """Canopy height on the survey grid: survey surface minus survey filled terrain."""
    cells = survey_terrain_cells(points, res, radius_factor)
    return (cells.filter(F.col("dsm").isNotNull() & F.col("dtm_filled").isNotNull())
            .select("cx", "cy", (F.col("dsm") - F.col("dtm_filled")).alias("chm")))


def survey_land_cover(points: DataFrame, res: float = 1.0, radius_factor: float = DEFAULT_RADIUS_FACTOR) -> DataFrame:
    """Land-cover code of each survey cell with a surface, from the raw layers of all tiles together."""
    r = reach(points, res, radius_factor, keep=("tile_id", "point_id", "z", "classification"))
    layers = layer_aggregates(r, by=(), layers=codes.ALL_LAYERS).filter(F.col("dsm").isNotNull())
    return lc.land_cover(layers, keys=("cx", "cy"))


def survey_buildings(points: DataFrame, res: float = 1.0, radius_factor: float = DEFAULT_RADIUS_FACTOR) -> DataFrame:
    """One row per building of the survey: first cell, cells, area in square metres, largest and mean canopy height."""
    cells = survey_terrain_cells(points, res, radius_factor).withColumn("land_cover", lc.land_cover_column())
    roofs = (cells.filter(F.col("land_cover") == codes.BUILDING)
             .select("cx", "cy", (F.col("dsm") - F.col("dtm_filled")).alias("chm")))
    return (connected_cells(roofs).groupBy("first_cx", "first_cy")
            .agg(F.count("*").alias("n_cells"), F.max("chm").alias("max_chm"), F.avg("chm").alias("mean_chm"))
            .select(F.col("first_cx").alias("cx"), F.col("first_cy").alias("cy"), "n_cells",
                    (F.col("n_cells") * F.lit(float(res) ** 2)).alias("area"), "max_chm", "mean_chm"))


def reflight_pairs(tile_files: DataFrame) -> DataFrame:
    """For each stem shared by tiles, the two tiles with the smallest paths, labelled
    'a' (earlier acquisition, then smaller path) and 'b'."""
    c = cat.catalog_files(tile_files).select("tile_id", "stem", "acquired_on")
    shared = cat.stem_collisions(tile_files).select("tile_id")
    c = c.join(shared, "tile_id", "left_semi")
    # Per stem the window holds only the tiles sharing it.
    two = (c.withColumn("_r", F.row_number().over(Window.partitionBy("stem").orderBy("tile_id")))
           .filter(F.col("_r") <= 2))
    order = Window.partitionBy("stem").orderBy("acquired_on", "tile_id")
    return (two.withColumn("_o", F.row_number().over(order))
            .select("tile_id", "stem", F.when(F.col("_o") == 1, "a").otherwise("b").alias("flight")))


def reflight_change(tile_files: DataFrame, point_records: DataFrame, res: float = 1.0,
                    radius_factor: float = DEFAULT_RADIUS_FACTOR) -> DataFrame:
    """Cell-by-cell surface difference between the two flights of a shared stem."""
    from pointgrid.operators.surfaces import surface_model

    pairs = reflight_pairs(tile_files)
    p = gridding_points(tile_files, point_records, unique=False).join(pairs.select("tile_id"), "tile_id",
                                                                      "left_semi")
    dsm = surface_model(p, res, radius_factor).join(pairs, "tile_id")
    a = dsm.filter(F.col("flight") == "a").select("stem", "cx", "cy", F.col("dsm").alias("dsm_a"))
    b = dsm.filter(F.col("flight") == "b").select("stem", "cx", "cy", F.col("dsm").alias("dsm_b"))
    return (a.join(b, ["stem", "cx", "cy"])
            .select("stem", "cx", "cy", "dsm_a", "dsm_b", (F.col("dsm_b") - F.col("dsm_a")).alias("change")))


def web_mercator_products(tile_files: DataFrame, point_records: DataFrame, res: float = 1.0,
                          unit: str = "m") -> DataFrame:
    """Elevation products after reprojecting every supported tile to Web Mercator first."""
    p = gridding_points(tile_files, point_records, unit=unit, epsg=None, target=crs.WEB_MERCATOR, unique=False)
    ok = product_tiles(tile_files, point_records, epsg=None)
    return elevation_products(p.join(ok, "tile_id", "left_semi"), res)
