"""Survey tables as delivered: explicit schemas and readers.

A survey folder holds one Parquet dataset per table. Reading with an explicit schema skips
inference, fixes column types for every job, and lets Parquet prune columns and push
filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TILE_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("file_signature", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("delivered_at", T.TimestampType()),
    T.StructField("acquired_on", T.DateType()),
    T.StructField("las_version", T.StringType()),
    T.StructField("point_format", T.ShortType()),
    T.StructField("point_count", T.LongType()),
    T.StructField("scale_x", T.DoubleType()),
    T.StructField("scale_y", T.DoubleType()),
    T.StructField("scale_z", T.DoubleType()),
    T.StructField("offset_x", T.DoubleType()),
    T.StructField("offset_y", T.DoubleType()),
    T.StructField("offset_z", T.DoubleType()),
    T.StructField("min_x", T.DoubleType()),
    T.StructField("max_x", T.DoubleType()),
    T.StructField("min_y", T.DoubleType()),
    T.StructField("max_y", T.DoubleType()),
    T.StructField("min_z", T.DoubleType()),
    T.StructField("max_z", T.DoubleType()),
    T.StructField("epsg", T.IntegerType()),
    T.StructField("crs_wkt", T.StringType()),
])

POINT_RECORDS = T.StructType([
    T.StructField("tile_path", T.StringType()),
    T.StructField("record_index", T.LongType()),
    T.StructField("x_raw", T.IntegerType()),
    T.StructField("y_raw", T.IntegerType()),
    T.StructField("z_raw", T.IntegerType()),
    T.StructField("intensity", T.IntegerType()),
    T.StructField("return_number", T.ShortType()),
    T.StructField("number_of_returns", T.ShortType()),
    T.StructField("classification", T.ShortType()),
    T.StructField("scan_angle", T.ShortType()),
    T.StructField("user_data", T.ShortType()),
    T.StructField("point_source_id", T.IntegerType()),
    T.StructField("gps_time", T.DoubleType()),
    T.StructField("withheld", T.BooleanType()),
    T.StructField("overlap", T.BooleanType()),
])

LAYER_RASTERS = T.StructType([
    T.StructField("raster_id", T.LongType()),
    T.StructField("tile_path", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("epsg", T.IntegerType()),
    T.StructField("origin_x", T.DoubleType()),
    T.StructField("origin_y", T.DoubleType()),
    T.StructField("pixel_width", T.DoubleType()),
    T.StructField("pixel_height", T.DoubleType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("nodata", T.DoubleType()),
    T.StructField("data_type", T.StringType()),
])

RASTER_PIXELS = T.StructType([
    T.StructField("raster_id", T.LongType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("col", T.IntegerType()),
    T.StructField("value", T.FloatType()),
])

PRODUCT_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("tile_path", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("params_hash", T.StringType()),
    T.StructField("resolution", T.DoubleType()),
    T.StructField("output_path", T.StringType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("error", T.StringType()),
    T.StructField("n_points", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
])

CLASS_CODES = T.StructType([
    T.StructField("code", T.ShortType()),
    T.StructField("name", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("is_noise", T.BooleanType()),
])

LAS_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

SCHEMAS = {
    "tile_files": TILE_FILES,
    "point_records": POINT_RECORDS,
    "layer_rasters": LAYER_RASTERS,
    "raster_pixels": RASTER_PIXELS,
    "product_runs": PRODUCT_RUNS,
    "class_codes": CLASS_CODES,
    "las_files": LAS_FILES,
}


def table_path(root: str, name: str) -> str:
    """Location of table `name` inside a survey folder (a `<name>.parquet` dataset)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one survey table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Survey:
    """Lazy handles on the tables of one survey folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
