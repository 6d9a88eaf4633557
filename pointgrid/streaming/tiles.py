"""Streaming over the tile listing: validation and incremental products as tiles arrive.

The listing is read with the file stream source, so each new listing file (a delivery)
becomes part of a micro-batch; `maxFilesPerTrigger` bounds a batch. Each micro-batch
runs an ordinary batch plan in `foreachBatch` against the static point records, and
merges its results into tables keyed by tile:

* a tile already in the status table is skipped, so a path listed again, a late copy or
  a replayed micro-batch after a restart adds nothing;
* product cells are written with dynamic partition overwrite by tile, so reprocessing a
  tile replaces its partition instead of appending a second copy;
* the stream's checkpoint records which listing files were consumed, so a restart
  resumes after the last committed batch.

At survey scale the point records should be stored partitioned by tile (see
`sources.points.write_point_table`): the per-batch semi-join on tile then prunes
partitions through dynamic partition pruning instead of scanning every record.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointgrid.plans import products as PR
from pointgrid.session import ensure_checkpoint_dir, materialize, read_if_exists
from pointgrid.sources import catalog as cat
from pointgrid.sources.tables import TILE_FILES, table_path

GRIDDING_EPSG = (32610,)


LISTING_PATTERN = "tile_files*.parquet"


def listing_files(spark: SparkSession, root: str) -> tuple[str, str]:
    """Folder and file pattern of a survey's listing, which is one Parquet file or a folder of them."""
    listing = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, "tile_files"))
    fs = listing.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(listing).isDirectory():
        return table_path(root, "tile_files"), "*.parquet"
    return root, listing.getName()


def listing_stream(spark: SparkSession, folder: str, pattern: str = LISTING_PATTERN,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The tile listing as a stream: every listing file matching `pattern` in `folder`,
    in order of arrival (modification time)."""
    r = (spark.readStream.schema(TILE_FILES)
         .option("pathGlobFilter", pattern)
         .option("latestFirst", "false"))
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(folder)


def _new_listing_rows(spark: SparkSession, batch: DataFrame, status_path: str) -> DataFrame:
    rows = batch.filter(F.col("path").isNotNull())
    seen = read_if_exists(spark, status_path)
    if seen is not None:
        rows = rows.join(seen.select(F.col("tile_id").alias("path")), "path", "left_anti")
    return rows


def status_batch_writer(point_records: DataFrame, status_path: str):
    """foreachBatch function: judge the batch's new tiles and append their status rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = _new_listing_rows(spark, batch, status_path)
        status = cat.tile_status(rows, point_records)
        status.write.mode("append").parquet(status_path)

    return write


def write_by_tile(cells: DataFrame, path: str) -> None:
    """Replace the tiles of `cells` in the table at `path`, which is partitioned by tile.

    Each tile is written by one task per 256 rows of cells; if every task held cells of every
    tile, the number of files would grow with the square of the survey.
    """
    (cells.repartition("tile_id", F.shiftright("cy", 8)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("tile_id").parquet(path))


def products_batch_writer(point_records: DataFrame, status_path: str, products_path: str,
                          res: float = 1.0, unit: str = "m"):
    """foreachBatch function: products of the batch's new good tiles, then their status."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = _new_listing_rows(spark, batch, status_path)
        checks = materialize(cat.tile_checks(rows, point_records, required_epsg=GRIDDING_EPSG), "stream-checks")
        good = checks.filter("ok").select("tile_id")
        p = PR.gridding_points(rows, point_records, unit=unit, epsg=GRIDDING_EPSG, unique=False)
        cells = materialize(PR.elevation_products(p.join(good, "tile_id", "left_semi"), res), "stream-cells")
        write_by_tile(cells, products_path)
        n = cells.groupBy("tile_id").agg(F.count("*").alias("n_cells"))
        status = (checks.join(n, "tile_id", "left")
                  .select("tile_id", "ok", "error", "n_points",
                          F.when(F.col("ok"), F.coalesce("n_cells", F.lit(0))).otherwise(F.lit(0))
                          .cast("long").alias("n_cells")))
        status.write.mode("append").parquet(status_path)

    return write


def run_stream(listing: DataFrame, writer, checkpoint_path: str, available_now: bool = True,
               timeout_s: float | None = None):
    """Start the stream with `writer` and, for available-now runs, wait until it is drained."""
    w = listing.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint_path)
    if available_now:
        w = w.trigger(availableNow=True)
    q = w.start()
    if available_now:
        q.awaitTermination(timeout_s)
    return q


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's checkpoint folder for one run's tables."""
    root = ensure_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def streaming_tile_status(spark: SparkSession, listing_folder: str, point_records: DataFrame,
                          work: str, pattern: str = LISTING_PATTERN,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the validation stream over everything listed so far; return the status table."""
    status_path = f"{work}/status"
    run_stream(listing_stream(spark, listing_folder, pattern, max_files_per_trigger),
               status_batch_writer(point_records, status_path), f"{work}/checkpoint")
    return spark.read.schema("tile_id string, ok boolean, error string, n_points bigint").parquet(status_path)


def incremental_products(spark: SparkSession, listing_folder: str, point_records: DataFrame, work: str,
                         res: float = 1.0, unit: str = "m", pattern: str = LISTING_PATTERN,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the incremental product stream; return the status table (tile_id, ok, error, n_cells)."""
    status_path = f"{work}/status"
    products_path = f"{work}/products"
    run_stream(listing_stream(spark, listing_folder, pattern, max_files_per_trigger),
               products_batch_writer(point_records, status_path, products_path, res, unit),
               f"{work}/checkpoint")
    return (spark.read.schema("tile_id string, ok boolean, error string, n_points bigint, n_cells bigint")
            .parquet(status_path).select("tile_id", "ok", "error", "n_cells"))
