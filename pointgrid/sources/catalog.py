"""Tile catalogue: which files of a survey are tiles, what they are called, whether they are usable.

The listing has one row per file with the header fields read from it. Rows repeating a
path are the same file. All functions here work on that listing (one row per file, small
next to the point records) and on per-tile aggregates of the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pointgrid.functions import codes, crs, paths

LAS_SIGNATURE = "LASF"


def catalog_files(tile_files: DataFrame) -> DataFrame:
    """Distinct tile files with header fields plus tile_id, folder, stem and suffix.

    tile_id is the folder-relative path, so equal stems in different folders stay apart.
    Rows repeating a path are identical copies, so a plain distinct (a hash aggregate on
    the whole row) removes them.
    """
    return (tile_files
            .filter(paths.is_tile_path("path"))
            .distinct()
            .withColumn("tile_id", F.col("path"))
            .withColumn("folder", paths.folder("path"))
            .withColumn("stem", paths.stem("path"))
            .withColumn("suffix", paths.suffix("path"))
            .withColumn("source_epsg", crs.resolve_epsg("epsg", "crs_wkt")))


def tile_catalog(tile_files: DataFrame) -> DataFrame:
    """One row per distinct tile file: tile_id, folder, stem, suffix, size_bytes, point_count."""
    return catalog_files(tile_files).select(
        "tile_id", "folder", "stem", "suffix", "size_bytes", "point_count")


def tile_crs(tile_files: DataFrame, target: int | None = None) -> DataFrame:
    """Each tile's source CRS (listing code, else WKT code) and the CRS its outputs carry."""
    cat = catalog_files(tile_files)
    out = F.lit(int(target)).cast("int") if target is not None else F.col("source_epsg")
    return cat.select(
        "tile_id",
        "source_epsg",
        out.alias("output_epsg"),
        F.col("source_epsg").isNotNull().alias("crs_known"),
        F.coalesce(F.col("source_epsg") == crs.GEOGRAPHIC, F.lit(False)).alias("geographic"),
    )


def record_bytes(point_format):
    """Record length in bytes for a LAS point format column (null for unknown formats)."""
    expr = None
    for fmt, size in codes.POINT_RECORD_BYTES.items():
        expr = (F.when(point_format == fmt, F.lit(size)) if expr is None
                else expr.when(point_format == fmt, F.lit(size)))
    return expr


def is_truncated(cat: DataFrame | None = None):
    """A file is truncated when it is smaller than its header plus its declared records.

    A compressed (.laz) file may be as small as a tenth of that.
    """
    whole = F.lit(codes.LAS_HEADER_BYTES) + F.col("point_count") * record_bytes(F.col("point_format"))
    needed = F.when(F.col("suffix") == "laz", whole / F.lit(codes.LAZ_COMPRESSION)).otherwise(whole)
    return F.coalesce(F.col("size_bytes") < needed, F.lit(False))


def record_stats(point_records: DataFrame, ground_classes=codes.PRODUCT_GROUND_CLASSES,
                 distinct: bool = True) -> DataFrame:
    """Per tile path: distinct records and whether any record is ground.

    A single count-distinct per tile plans as a two-phase aggregate that first shuffles
    on (tile_path, record_index), so a tile holding a large share of the survey is spread
    over many tasks instead of landing in one. With distinct=False, n_points counts
    records including repeats: enough to tell an empty tile, and a plain count combines
    map-side, so only one row per tile and task is shuffled.
    """
    n = F.count_distinct("record_index") if distinct else F.count("*")
    return point_records.groupBy("tile_path").agg(
        n.alias("n_points"),
        F.max(F.col("classification").isin(*ground_classes).cast("int")).alias("n_ground_flag"),
    ).select(
        F.col("tile_path").alias("tile_id"),
        "n_points",
        (F.col("n_ground_flag") == 1).alias("has_ground"),
    )


def tile_checks(tile_files: DataFrame, point_records: DataFrame,
                ground_classes=codes.PRODUCT_GROUND_CLASSES,
                required_epsg: tuple[int, ...] | None = None, distinct: bool = True,
                stats: DataFrame | None = None) -> DataFrame:
    """Judge every catalogued tile; the first failing check names the error.

    Checks in order: not a lidar file, truncated, no CRS, (CRS not among `required_epsg`),
    no points, no ground points. Returns the catalogue columns plus ok, error, n_points.
    Jobs that only select the good tiles pass distinct=False (see `record_stats`): the
    verdicts are the same, n_points then counts repeats too. A job that already has
    per-tile record statistics (tile_id, n_points, has_ground, and any other columns,
    which are kept) passes them as `stats` instead of `point_records`.
    """
    cat = catalog_files(tile_files)
    if stats is None:
        stats = record_stats(point_records, ground_classes, distinct)
    j = cat.join(stats, "tile_id", "left")
    err = (F.when(F.col("file_signature") != LAS_SIGNATURE, F.lit("not_lidar"))
           .when(is_truncated(), F.lit("truncated"))
           .when(F.col("source_epsg").isNull(), F.lit("no_crs")))
    if required_epsg is not None:
        err = err.when(~F.col("source_epsg").isin(*required_epsg), F.lit("unsupported_crs"))
    err = (err.when(F.coalesce(F.col("n_points"), F.lit(0)) == 0, F.lit("no_points"))
           .when(~F.coalesce(F.col("has_ground"), F.lit(False)), F.lit("no_ground")))
    return (j.withColumn("error", err)
            .withColumn("ok", F.col("error").isNull())
            .withColumn("n_points", F.coalesce(F.col("n_points"), F.lit(0)).cast("long")))


def tile_status(tile_files: DataFrame, point_records: DataFrame) -> DataFrame:
    """Usable-or-not verdict per tile for elevation products, with the first reason it fails."""
    return tile_checks(tile_files, point_records).select("tile_id", "ok", "error", "n_points")


def empty_tiles(tile_files: DataFrame, point_records: DataFrame) -> DataFrame:
    """Lidar tiles of the listing for which no point record was read."""
    seen = point_records.select(F.col("tile_path").alias("tile_id")).distinct()
    return (catalog_files(tile_files)
            .filter(F.col("file_signature") == LAS_SIGNATURE)
            .join(seen, "tile_id", "left_anti")
            .select("tile_id", F.col("point_count").alias("header_count")))


def stem_collisions(tile_files: DataFrame) -> DataFrame:
    """Tiles whose stem is shared with another tile, so stem-only output names would collide."""
    cat = catalog_files(tile_files).select("tile_id", "stem")
    counts = cat.groupBy("stem").agg(F.count("*").alias("n_same")).filter(F.col("n_same") > 1)
    return cat.join(counts, "stem").select("tile_id", "stem", "n_same")


def tile_positions(spark: SparkSession, tile_files: DataFrame) -> DataFrame:
    """Zero-based position of each tile in path order, compared component by component.

    A global dense rank cannot be computed by a window without funnelling every row into
    one task, so the catalogue is range-sorted and numbered with zipWithIndex, which counts
    each sorted partition and offsets the next by the running total.
    """
    keys = (catalog_files(tile_files)
            .select("tile_id", paths.sort_key("tile_id").alias("_key"))
            .orderBy("_key")
            .select("tile_id"))
    indexed = keys.rdd.zipWithIndex().map(lambda r: (r[0][0], r[1]))
    schema = T.StructType([T.StructField("tile_id", T.StringType()), T.StructField("pos", T.LongType())])
    return spark.createDataFrame(indexed, schema)


def tile_slice(spark: SparkSession, tile_files: DataFrame,
               start: int | None = None, end: int | None = None) -> DataFrame:
    """Tiles at sorted positions start <= pos < end; a missing end means to the last tile."""
    for name, v in (("start", start), ("end", end)):
        if v is not None and v < 0:
            raise ValueError(f"{name} must not be negative, got {v}")
    pos = tile_positions(spark, tile_files)
    cond = F.col("pos") >= F.lit(start or 0)
    if end is not None:
        cond = cond & (F.col("pos") < F.lit(end))
    return pos.filter(cond)


def delivery_lag(tile_files: DataFrame, late_days: float = 7.0) -> DataFrame:
    """Per acquisition day: tiles delivered, the longest delay and how many came later than a week."""
    cat = catalog_files(tile_files)
    lag = ((F.unix_micros("delivered_at") - F.unix_date("acquired_on").cast("long") * F.lit(86400_000_000))
           / F.lit(86400e6))
    return (cat.withColumn("lag_days", lag)
            .groupBy("acquired_on")
            .agg(F.count("*").alias("n_tiles"),
                 F.max("lag_days").alias("max_lag_days"),
                 F.count_if(F.col("lag_days") > F.lit(late_days)).alias("n_late")))
