"""Survey quality checks and summaries over the point records and the tile listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointgrid.functions import codes
from pointgrid.functions.grid import cell_index
from pointgrid.operators.surfaces import tile_bounds
from pointgrid.sources import catalog as cat
from pointgrid.sources import points as pts


def header_bounds_check(tile_files: DataFrame, points: DataFrame) -> DataFrame:
    """Header bounds and count of each tile against its decoded points.

    stale: a header bound is missing or off by more than the axis scale.
    """
    b = tile_bounds(points)
    h = cat.catalog_files(tile_files).select(
        "tile_id", "point_count", "scale_x", "scale_y", "scale_z",
        *[F.col(c).alias(f"h_{c}") for c in ("min_x", "max_x", "min_y", "max_y", "min_z", "max_z")])
    j = b.join(h, "tile_id")
    off = None
    for c in ("min_x", "max_x", "min_y", "max_y", "min_z", "max_z"):
        scale = F.col("scale_" + c[-1])
        bad = F.col(f"h_{c}").isNull() | (F.abs(F.col(f"h_{c}") - F.col(c)) > scale)
        off = bad if off is None else off | bad
    return j.select("tile_id", "n_points", F.col("point_count").alias("header_count"),
                    "min_x", "max_x", "min_y", "max_y", "min_z", "max_z",
                    F.coalesce(off, F.lit(True)).alias("stale"),
                    (F.col("point_count") != F.col("n_points")).alias("count_mismatch"))


def survey_class_summary(points: DataFrame, class_codes: DataFrame) -> DataFrame:
    """Points per class over the survey with names; codes missing from the list are flagged.

    The class list has at most 256 one-byte codes, so it is broadcast; the grouped result
    has at most 256 rows, so the survey total is a window over that small result.
    """
    per = points.groupBy("classification").agg(F.count("*").alias("n_points"),
                                                F.count_distinct("tile_id").alias("n_tiles"))
    names = F.broadcast(class_codes.select(F.col("code").alias("classification"), "name", "is_noise"))
    total = F.sum("n_points").over(Window.partitionBy())
    return (per.join(names, "classification", "left")
            .select("classification", "name", F.col("name").isNotNull().alias("known"),
                    F.coalesce("is_noise", F.lit(False)).alias("is_noise"),
                    "n_points", "n_tiles", (F.col("n_points") / total).alias("share")))


def cell_point_density(points: DataFrame, res: float = 10.0) -> DataFrame:
    """Returns per containing cell: all, first returns, ground, noise, and points per unit area."""
    return (points.groupBy("tile_id", cell_index("x", res).alias("cx"), cell_index("y", res).alias("cy"))
            .agg(F.count("*").alias("n_points"),
                 F.count_if(F.col("return_number") == 1).alias("n_first"),
                 F.count_if(F.col("classification") == 2).alias("n_ground"),
                 F.count_if(F.col("classification").isin(*codes.NOISE_CLASSES)).alias("n_noise"))
            .withColumn("density", F.col("n_points") / F.lit(float(res) ** 2)))


def flight_line_summary(points: DataFrame) -> DataFrame:
    """Per flight line: points, tiles, GPS time span, points without time, overlap points."""
    return points.groupBy("point_source_id").agg(
        F.count("*").alias("n_points"),
        F.count_distinct("tile_id").alias("n_tiles"),
        F.min("gps_time").alias("gps_min"),
        F.max("gps_time").alias("gps_max"),
        F.count_if(F.col("gps_time").isNull()).alias("n_no_time"),
        F.count_if("overlap").alias("n_overlap"))


def return_summary(points: DataFrame) -> DataFrame:
    """Single, first, last and intermediate returns per tile."""
    rn, nr = F.col("return_number"), F.col("number_of_returns")
    multi = nr > 1
    first = multi & (rn == 1)
    last = multi & (rn == nr)
    return points.groupBy("tile_id").agg(
        F.count("*").alias("n_points"),
        F.count_if(nr == 1).alias("n_single"),
        F.count_if(first).alias("n_first"),
        F.count_if(last).alias("n_last"),
        F.count_if(multi & ~first & ~last).alias("n_intermediate"),
        F.max(nr).cast("short").alias("max_returns"))


def approx_occupied_cells(points: DataFrame, res: float = 1.0, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct occupied cells per tile (HyperLogLog++), exact point count."""
    cell = F.struct(cell_index("x", res).alias("cx"), cell_index("y", res).alias("cy"))
    return points.groupBy("tile_id").agg(F.approx_count_distinct(cell, rsd).alias("n_cells_est"),
                                         F.count("*").alias("n_points"))


def tile_quality_report(tile_files: DataFrame, point_records: DataFrame, class_codes: DataFrame) -> DataFrame:
    """One sign-off line per catalogued tile: status, stale header, content counts.

    Every figure comes from one shuffle of the records on (tile_path, record_index): that
    grouping gives each distinct record with its number of copies, and the per-tile
    counts, ground flag and decoded bounds (a repeat cannot move a minimum or maximum)
    follow from it. Hashing on both keys spreads a tile holding a large share of the
    survey over many tasks.
    """
    h = pts.lidar_headers(tile_files).drop("epsg")
    known = F.broadcast(class_codes.select(F.col("code").alias("classification"), F.lit(True).alias("_known")))
    dec = point_records.join(h, "tile_path", "left")
    coord = {a: F.col(f"{a}_raw") * F.col(f"scale_{a}") + F.col(f"offset_{a}") for a in "xyz"}
    rec = dec.groupBy("tile_path", "record_index").agg(
        F.count("*").alias("copies"),
        F.first("classification").alias("classification"),
        F.first("withheld").alias("withheld"),
        *[F.first(coord[a]).alias(f"_{a}") for a in "xyz"])
    per_tile = (rec.join(known, "classification", "left")
                .groupBy(F.col("tile_path").alias("tile_id")).agg(
                    F.count("*").alias("n_points"),
                    F.max(F.col("classification").isin(*codes.PRODUCT_GROUND_CLASSES)).alias("has_ground"),
                    F.sum(F.col("copies") - 1).alias("n_repeated"),
                    F.count_if(F.col("classification").isin(*codes.NOISE_CLASSES)).alias("_noise"),
                    F.count_if(F.col("_known").isNull()).alias("n_unknown_class"),
                    F.count_if("withheld").alias("n_withheld"),
                    *[agg(f"_{a}").alias(f"p_{name}_{a}") for a in "xyz"
                      for name, agg in (("min", F.min), ("max", F.max))]))
    checks = cat.tile_checks(tile_files, None, stats=per_tile)
    off = None
    for a in "xyz":
        for name in ("min", "max"):
            header, seen = F.col(f"{name}_{a}"), F.col(f"p_{name}_{a}")
            bad = header.isNull() | (F.abs(header - seen) > F.col(f"scale_{a}"))
            off = bad if off is None else off | bad
    return checks.select(
        "tile_id", "ok", "error",
        F.when(F.col("p_min_x").isNotNull(), off).alias("stale"),
        "n_points",
        F.coalesce("n_repeated", F.lit(0)).cast("long").alias("n_repeated"),
        F.when(F.col("n_points") > 0, F.col("_noise") / F.col("n_points")).alias("noise_share"),
        F.coalesce("n_unknown_class", F.lit(0)).cast("long").alias("n_unknown_class"),
        F.coalesce("n_withheld", F.lit(0)).cast("long").alias("n_withheld"))