"""Survey jobs as functions of (spark, survey folder) -> DataFrame.

Each function reads the tables of one survey folder (see `sources.tables`), runs one job
over all of them with its standard parameters, and returns the result lazily. These are
the entry points a scheduler or notebook calls; the library functions they compose take
DataFrames and parameters and can be reused with other settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointgrid.functions import crs
from pointgrid.operators import landcover as lc
from pointgrid.operators import quality as Q
from pointgrid.operators import runlog
from pointgrid.operators import surfaces as S
from pointgrid.plans import batch as B
from pointgrid.plans import products as PR
from pointgrid.plans import raster_jobs as RJ
from pointgrid.session import materialize, scratch_path
from pointgrid.sources import catalog as cat
from pointgrid.sources import points as pts
from pointgrid.sources.tables import Survey
from pointgrid.streaming import tiles as ST

GRID_EPSG = 32610
PRODUCT_RES = 1.0
FINE_RES = 0.3
METRIC_RES = 10.0
OUT_ROOT = "out"


def _survey(spark: SparkSession, root: str) -> Survey:
    return Survey(spark, root)


def _ingested(s: Survey) -> DataFrame:
    return pts.point_ingest(s.tile_files, s.point_records)


def _grid_points(s: Survey, unique: bool = True, unit: str = "m") -> DataFrame:
    return PR.gridding_points(s.tile_files, s.point_records, unit=unit, epsg=(GRID_EPSG,), unique=unique)


# Catalogue and ingest -------------------------------------------------------------------

def tile_catalog(spark, root):
    """Every tile file of the survey with folder, stem and suffix."""
    return cat.tile_catalog(_survey(spark, root).tile_files)


def tile_status(spark, root):
    """Usable-or-not verdict per tile for elevation products."""
    s = _survey(spark, root)
    return cat.tile_status(s.tile_files, s.point_records)


def point_ingest(spark, root):
    """Decoded points of lidar tiles, one row per distinct record."""
    return _ingested(_survey(spark, root))


def repeated_records(spark, root):
    """Records read more than once."""
    return pts.repeated_records(_survey(spark, root).point_records)


def header_bounds_check(spark, root):
    """Header bounds and counts against the decoded points."""
    s = _survey(spark, root)
    return Q.header_bounds_check(s.tile_files, _ingested(s))


def tile_crs(spark, root):
    """Each tile's resolved CRS; outputs keep the source CRS."""
    return cat.tile_crs(_survey(spark, root).tile_files, None)


def tile_crs_web_mercator(spark, root):
    """Each tile's resolved CRS with outputs requested in Web Mercator."""
    return cat.tile_crs(_survey(spark, root).tile_files, crs.WEB_MERCATOR)


def empty_tiles(spark, root):
    """Listed lidar tiles without any point record."""
    s = _survey(spark, root)
    return cat.empty_tiles(s.tile_files, s.point_records)


def stem_collisions(spark, root):
    """Tiles whose stems collide across folders."""
    return cat.stem_collisions(_survey(spark, root).tile_files)


def unknown_class_quarantine(spark, root):
    """Records with class codes missing from the class list, per tile and code."""
    s = _survey(spark, root)
    return pts.unknown_class_summary(s.point_records, s.class_codes)


# Point filters and projections ------------------------------------------------------------

def z_to_meters(spark, root):
    """Heights converted from international feet to metres."""
    return pts.convert_units(_ingested(_survey(spark, root)), "ft").select("tile_id", "point_id", "x", "y", "z")


def drop_noise(spark, root):
    """Decoded points without noise classes."""
    return pts.drop_noise(_ingested(_survey(spark, root))).select(
        "tile_id", "point_id", "x", "y", "z", "classification")


def select_layer(spark, root):
    """Points of the building layer."""
    return pts.select_layer(_ingested(_survey(spark, root)), "bm").select(
        "tile_id", "point_id", "x", "y", "z", "classification")


def reproject_points(spark, root):
    """Points moved to Web Mercator."""
    p = _ingested(_survey(spark, root)).filter(F.col("epsg").isin(GRID_EPSG, crs.GEOGRAPHIC))
    return pts.reproject(p, crs.WEB_MERCATOR).select("tile_id", "point_id", "x", "y", "z")


# Radius gridding -------------------------------------------------------------------------

def radius_point_counts(spark, root):
    """Points and ground points reaching each 1 m cell under radius gridding."""
    return S.radius_point_counts(_grid_points(_survey(spark, root), unique=False), PRODUCT_RES)


def surface_model(spark, root):
    """Per-tile DSM at 1 m."""
    return S.surface_model(_grid_points(_survey(spark, root), unique=False), PRODUCT_RES)


def terrain_idw(spark, root):
    """Per-tile raw inverse-distance DTM at 1 m."""
    t = S.terrain_idw(_grid_points(_survey(spark, root)), PRODUCT_RES)
    return t.select("tile_id", "cx", "cy", "dtm", "n_ground")


def class_surfaces(spark, root):
    """Highest return of each class layer per 1 m cell."""
    return S.class_surfaces(_grid_points(_survey(spark, root), unique=False), PRODUCT_RES)


def class_presence(spark, root):
    """Classes present per tile with their distinct point counts."""
    return S.class_presence(_ingested(_survey(spark, root)))


def tile_bounds(spark, root):
    """Bounding box of each tile's points."""
    return S.tile_bounds(_ingested(_survey(spark, root)))


def derive_grid(spark, root):
    """Each layer's own grid sized from its points."""
    p = _grid_points(_survey(spark, root))
    return S.derive_grid(p, PRODUCT_RES)


def rasterize_layer(spark, root):
    """Per-tile raw terrain layer clipped to the ground points' cell range."""
    s = _survey(spark, root)
    p = pts.unique_points(pts.select_layer(pts.decode_records(s.tile_files, s.point_records), "dtm")
                          .filter(F.col("epsg") == GRID_EPSG)
                          .select("tile_id", "point_id", "x", "y", "z", "classification"))
    return S.rasterize_layer(p, "dtm", PRODUCT_RES)


def rasterize_surface(spark, root):
    """Per-tile surface layer clipped to the points' cell range."""
    s = _survey(spark, root)
    p = (pts.decode_records(s.tile_files, s.point_records).filter(F.col("epsg") == GRID_EPSG)
         .select("tile_id", "point_id", "x", "y", "z", "classification"))
    return S.rasterize_layer(p, "dsm", PRODUCT_RES)


# Products --------------------------------------------------------------------------------

def elevation_layers(spark, root):
    """All twelve layers per tile on the ground-extent grid at 1 m."""
    return PR.elevation_layers(_grid_points(_survey(spark, root), unique=False), PRODUCT_RES)


def _layer_cells(spark, root) -> DataFrame:
    return PR.product_cells(elevation_layers(spark, root))


def presence_masks(spark, root):
    """Per-cell presence masks of the eleven class layers."""
    return lc.presence_masks(elevation_layers(spark, root))


def coverage_mask(spark, root):
    """Largest class with returns per cell."""
    return lc.coverage_mask(elevation_layers(spark, root))


def fill_nearest(spark, root):
    """Every cell's terrain, gaps filled from the nearest raw terrain cell."""
    return lc.fill_nearest(elevation_layers(spark, root))


def mask_uncovered(spark, root):
    """Filled terrain blanked where no surface class has returns."""
    return _layer_cells(spark, root).select("tile_id", "cx", "cy", "dtm_filled")


def ground_split(spark, root):
    """Ground / unclassified / none label per cell."""
    return lc.ground_split(elevation_layers(spark, root))


def tallest_class(spark, root):
    """Tallest vegetation or building class per cell."""
    return lc.tallest_class(elevation_layers(spark, root))


def land_cover(spark, root):
    """Land-cover code per cell."""
    return lc.land_cover(elevation_layers(spark, root))


def canopy_height(spark, root):
    """Canopy height model per cell."""
    return lc.canopy_height(_layer_cells(spark, root))


def _product_points(s: Survey) -> DataFrame:
    good = PR.product_tiles(s.tile_files, s.point_records, epsg=(GRID_EPSG,))
    return _grid_points(s, unique=False).join(good, "tile_id", "left_semi")


def elevation_products(spark, root):
    """Surface, raw and filled terrain, coverage, canopy height and land cover of good tiles."""
    return PR.elevation_products(_product_points(_survey(spark, root)), PRODUCT_RES)


def band_presence(spark, root):
    """Which of classes 1..6 have a non-zero mask cell per tile."""
    return lc.band_presence(lc.with_coverage(elevation_layers(spark, root)))


def band_index(spark, root):
    """Gap-free band numbers of each tile's class map."""
    return lc.band_index(band_presence(spark, root))


def class_bands(spark, root):
    """Long band stack per tile: land cover, then present class masks."""
    cells = _layer_cells(spark, root)
    return lc.class_bands(cells, lc.band_index(lc.band_presence(cells)))


def land_cover_area(spark, root):
    """Area and share of each land-cover code per good tile."""
    return PR.land_cover_area(elevation_products(spark, root), PRODUCT_RES)


def canopy_summary(spark, root):
    """Canopy height statistics per tile."""
    return PR.canopy_summary(canopy_height(spark, root))


def _exported(spark, write) -> DataFrame:
    """The manifest of files that `write` makes in a new scratch folder, with paths as below OUT_ROOT."""
    folder = scratch_path(spark, "rasters")
    written = materialize(write(folder), "manifest")
    return written.drop("error").withColumn(
        "output_path", F.concat(F.lit(OUT_ROOT), F.substring("output_path", len(folder) + 1, 1 << 30)))


def products_web_mercator(spark, root):
    """Elevation products after reprojecting every tile to Web Mercator."""
    s = _survey(spark, root)
    return PR.web_mercator_products(s.tile_files, s.point_records, PRODUCT_RES)


# Survey-wide grids -----------------------------------------------------------------------

def survey_surface_model(spark, root):
    """One seamless DSM over all UTM tiles."""
    return PR.survey_surface_model(_grid_points(_survey(spark, root), unique=False), PRODUCT_RES)


def survey_terrain(spark, root):
    """One seamless gap-filled terrain over all UTM tiles."""
    return PR.survey_terrain(_grid_points(_survey(spark, root)), PRODUCT_RES)


def survey_canopy_height(spark, root):
    """One seamless canopy height model over all UTM tiles."""
    return PR.survey_canopy_height(_grid_points(_survey(spark, root)), PRODUCT_RES)


def survey_land_cover(spark, root):
    """Land-cover code per cell of one seamless grid over all UTM tiles."""
    return PR.survey_land_cover(_grid_points(_survey(spark, root)), PRODUCT_RES)


def survey_buildings(spark, root):
    """Every building of the UTM tiles as one object, also across tile borders."""
    return PR.survey_buildings(_grid_points(_survey(spark, root)), PRODUCT_RES)


def reflight_change(spark, root):
    """Surface change between two flights of the same tile."""
    s = _survey(spark, root)
    return PR.reflight_change(s.tile_files, s.point_records, PRODUCT_RES)


# Height metrics ------------------------------------------------------------------------------


# Quality and summaries ---------------------------------------------------------------------

def survey_class_summary(spark, root):
    """Points per class over the whole survey."""
    s = _survey(spark, root)
    return Q.survey_class_summary(_ingested(s), s.class_codes)


def cell_point_density(spark, root):
    """Return density per 10 m cell of UTM tiles."""
    p = _ingested(_survey(spark, root)).filter(F.col("epsg") == GRID_EPSG)
    return Q.cell_point_density(p, METRIC_RES)


def flight_line_summary(spark, root):
    """Points, tiles and GPS span per flight line."""
    return Q.flight_line_summary(_ingested(_survey(spark, root)))


def return_summary(spark, root):
    """Return-number shares per tile."""
    return Q.return_summary(_ingested(_survey(spark, root)))


def approx_occupied_cells(spark, root):
    """Approximate occupied 1 m cells per UTM tile."""
    p = _ingested(_survey(spark, root)).filter(F.col("epsg") == GRID_EPSG)
    return Q.approx_occupied_cells(p, PRODUCT_RES)


def tile_quality_report(spark, root):
    """One sign-off line per tile."""
    s = _survey(spark, root)
    return Q.tile_quality_report(s.tile_files, s.point_records, s.class_codes)


# Layer rasters -------------------------------------------------------------------------------


def fill_and_classify(spark, root):
    """Coverage, filled terrain and land cover per terrain pixel from layer rasters."""
    s = _survey(spark, root)
    return RJ.fill_and_classify(s.layer_rasters, s.raster_pixels)


# Run log, resume, batch and streaming -----------------------------------------------------

def _params(s: Survey) -> str | None:
    return runlog.prevailing_params(s.product_runs)


def tile_slice(spark, root):
    """Tiles at sorted positions 3 to 12."""
    return cat.tile_slice(spark, _survey(spark, root).tile_files, 3, 13)


def tile_slice_from(spark, root):
    """Tiles from sorted position 3 to the end."""
    return cat.tile_slice(spark, _survey(spark, root).tile_files, 3, None)


def pending_tiles(spark, root):
    """Tiles not yet finished with the prevailing parameter set."""
    s = _survey(spark, root)
    return runlog.pending_tiles(s.tile_files, s.product_runs, _params(s))


def batch_products(spark, root):
    """Status of a batch product run over every pending tile."""
    s = _survey(spark, root)
    return B.batch_products(spark, s.tile_files, s.point_records, s.product_runs, _params(s), PRODUCT_RES)


def batch_products_slice(spark, root):
    """Status of a batch product run over pending tiles among sorted positions 3 to 12."""
    s = _survey(spark, root)
    return B.batch_products(spark, s.tile_files, s.point_records, s.product_runs, _params(s), PRODUCT_RES,
                            start=3, end=13)


def latest_run_state(spark, root):
    """Latest state per tile, parameter set and kind."""
    return runlog.latest_run_state(_survey(spark, root).product_runs)


def run_errors_summary(spark, root):
    """Failed runs by normalised error."""
    return runlog.run_errors_summary(_survey(spark, root).product_runs)


def run_durations(spark, root):
    """Seconds per successful output, per product."""
    return runlog.run_durations(_survey(spark, root).product_runs)


def stale_outputs(spark, root):
    """Outputs made with other than the prevailing parameters and not remade."""
    s = _survey(spark, root)
    return runlog.stale_outputs(s.product_runs, _params(s))


def delivery_lag(spark, root):
    """Delivery delay per acquisition day."""
    return cat.delivery_lag(_survey(spark, root).tile_files)


def streaming_tile_status(spark, root):
    """Tile status kept by a stream over the listing (run to completion)."""
    s = _survey(spark, root)
    work = ST.scratch_folder(spark, "tile-status")
    folder, pattern = ST.listing_files(spark, root)
    return ST.streaming_tile_status(spark, folder, s.point_records, work, pattern=pattern)


def incremental_products(spark, root):
    """Status of the incremental product stream over the listing (run to completion)."""
    s = _survey(spark, root)
    work = ST.scratch_folder(spark, "incremental-products")
    folder, pattern = ST.listing_files(spark, root)
    return ST.incremental_products(spark, folder, s.point_records, work, PRODUCT_RES, pattern=pattern)

