"""Point ingest: stored integer records to decoded coordinates, one row per distinct record.

Records carry raw integers; the tile's header gives scale and offset. Repeated records
(same tile and record index, identical rows) must count once. Removing them needs a
shuffle on the record key; we shuffle on a *spatial block* of the tile instead, which also
satisfies the de-duplication (copies fall in the same block) and leaves every partition
holding whole neighbourhoods. The gridding that follows then combines most of its
per-cell partial aggregates before its own shuffle. A block is cut further by ranges of the
record index, so a tile of fixed area that keeps gaining records gives more groups, not
larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointgrid.functions import codes, crs
from pointgrid.functions.grid import block_index

# Side of the de-duplication block in CRS units (metres for projected tiles).
DEFAULT_BLOCK = 64.0
# Records of one tile whose index shares all but the lowest 20 bits may go to one task.
INDEX_RANGE_BITS = 20

POINT_COLUMNS = ("tile_id", "point_id", "x", "y", "z", "classification", "intensity",
                 "return_number", "number_of_returns", "point_source_id", "gps_time",
                 "withheld", "overlap", "epsg")


def lidar_headers(tile_files: DataFrame) -> DataFrame:
    """One header row per lidar file (signature 'LASF'), with its resolved EPSG code."""
    return (tile_files
            .filter(F.col("file_signature") == "LASF")
            .select(F.col("path").alias("tile_path"),
                    "scale_x", "scale_y", "scale_z", "offset_x", "offset_y", "offset_z",
                    crs.resolve_epsg("epsg", "crs_wkt").alias("epsg"))
            .distinct())


def decode_records(tile_files: DataFrame, point_records: DataFrame) -> DataFrame:
    """Decoded records of lidar tiles, repeats still present.

    The header side is one row per file; adaptive execution broadcasts it when its
    measured size is below the broadcast threshold and otherwise sort-merge joins with
    skew splitting, so no size is assumed here.
    """
    h = lidar_headers(tile_files)
    r = point_records.join(h, "tile_path")
    return r.select(
        F.col("tile_path").alias("tile_id"),
        F.col("record_index").alias("point_id"),
        (F.col("x_raw") * F.col("scale_x") + F.col("offset_x")).alias("x"),
        (F.col("y_raw") * F.col("scale_y") + F.col("offset_y")).alias("y"),
        (F.col("z_raw") * F.col("scale_z") + F.col("offset_z")).alias("z"),
        "classification", "intensity", "return_number", "number_of_returns",
        "point_source_id", "gps_time", "withheld", "overlap", "epsg",
    )


def index_range(point_id: str = "point_id") -> Column:
    """The range of about a million record indexes that a point falls in."""
    return F.shiftright(point_id, INDEX_RANGE_BITS)


def unique_points(points: DataFrame, block: float = DEFAULT_BLOCK) -> DataFrame:
    """Drop repeated (tile_id, point_id) rows by shuffling on spatial blocks and index ranges of each tile.

    Copies are identical rows, so they share a block and a range; the de-duplication aggregate is
    satisfied by the block partitioning and adds no second exchange.
    """
    keyed = (points
             .withColumn("_bx", block_index("x", block))
             .withColumn("_by", block_index("y", block))
             .withColumn("_range", index_range())
             .repartition("tile_id", "_bx", "_by", "_range"))
    return (keyed.dropDuplicates(["tile_id", "_bx", "_by", "_range", "point_id"])
            .drop("_bx", "_by", "_range"))


def point_ingest(tile_files: DataFrame, point_records: DataFrame, block: float = DEFAULT_BLOCK) -> DataFrame:
    """The point table: one decoded row per distinct record of a lidar tile, in its own CRS."""
    return unique_points(decode_records(tile_files, point_records), block).select(*POINT_COLUMNS)


def orphan_records(tile_files: DataFrame, point_records: DataFrame) -> DataFrame:
    """Records that cannot be decoded: their tile is unlisted or not a lidar file."""
    return point_records.join(lidar_headers(tile_files).select("tile_path"), "tile_path", "left_anti")


def write_point_table(points: DataFrame, out_path: str, mode: str = "overwrite") -> None:
    """Write points as Parquet partitioned by tile; big tiles are spread over several files."""
    (points
     .repartition("tile_id", block_index("x", 1000.0), block_index("y", 1000.0), index_range())
     .write.mode(mode).partitionBy("tile_id").parquet(out_path))


def repeated_records(point_records: DataFrame) -> DataFrame:
    """(tile_path, record_index) pairs read more than once, with how many rows carry them."""
    return (point_records.groupBy("tile_path", "record_index")
            .agg(F.count("*").alias("copies"))
            .filter(F.col("copies") > 1))


def unknown_class_records(point_records: DataFrame, class_codes: DataFrame) -> DataFrame:
    """Records whose class code the class list lacks.

    The class list is keyed by a one-byte LAS code, so it can never exceed 256 rows and is
    broadcast unconditionally.
    """
    known = F.broadcast(class_codes.select(F.col("code").alias("classification")))
    return point_records.join(known, "classification", "left_anti")


def unknown_class_summary(point_records: DataFrame, class_codes: DataFrame) -> DataFrame:
    """Per tile and unknown code, the distinct records carrying it."""
    return (unknown_class_records(point_records, class_codes)
            .groupBy("tile_path", "classification")
            .agg(F.count_distinct("record_index").alias("n_records")))


def write_quarantine(point_records: DataFrame, class_codes: DataFrame, out_path: str,
                     mode: str = "overwrite") -> None:
    """Set aside records with unknown class codes as a table partitioned by code."""
    (unknown_class_records(point_records, class_codes)
     .dropDuplicates(["tile_path", "record_index"])
     .write.mode(mode).partitionBy("classification").parquet(out_path))


def convert_units(points: DataFrame, unit: str) -> DataFrame:
    """Heights in metres from the survey's elevation unit; x and y are left alone."""
    f = codes.unit_factor(unit)
    return points if f == 1.0 else points.withColumn("z", F.col("z") * F.lit(f))


def drop_noise(points: DataFrame) -> DataFrame:
    """Remove low (7) and high (18) noise points."""
    return points.filter(~F.col("classification").isin(*codes.NOISE_CLASSES))


def select_layer(points: DataFrame, layer: str) -> DataFrame:
    """Points of one named layer, noise removed first; dsm keeps every other class."""
    code = codes.layer_class(layer)
    p = drop_noise(points)
    return p if code is None else p.filter(F.col("classification") == F.lit(code))


def reproject(points: DataFrame, target: int = crs.WEB_MERCATOR, source_col: str = "epsg") -> DataFrame:
    """Move points to EPSG `target`; points in an unsupported or unknown CRS are left out."""
    # The filter tests the code only: one on the moved position would compute that once more.
    return (points.filter(crs.supported(F.col(source_col)) & F.col("x").isNotNull() & F.col("y").isNotNull())
            .withColumn("_xy", crs.transform("x", "y", source_col, target))
            .withColumn("x", F.col("_xy.x"))
            .withColumn("y", F.col("_xy.y"))
            .drop("_xy")
            .withColumn(source_col, F.lit(int(target))))
