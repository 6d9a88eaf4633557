"""Products from layer rasters made earlier: align, cover, fill, classify.

The same cell rules as the point pipeline, applied to terrain-raster pixels: (col, row)
stand in for (cx, cy), and nearest-fill ties go to the lowest row, then column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointgrid.operators import landcover as lc
from pointgrid.session import ensure_checkpoint_dir, materialize
from pointgrid.sources import rasters as R


def fill_and_classify_cells(layer_rasters: DataFrame, raster_pixels: DataFrame, block: int = 8) -> DataFrame:
    """Per terrain pixel: aligned layers, coverage, filled masked terrain and land cover."""
    ensure_checkpoint_dir(layer_rasters.sparkSession)
    layers = R.aligned_layers(R.align_grid(layer_rasters, raster_pixels))
    cov = materialize(lc.with_coverage(layers), "layers")
    found = lc.gap_values(cov, by=("tile_id",), x="col", y="row", only_covered=True, block=block)
    keys = ["tile_id", "row", "col"]
    return (cov.join(found.select(*keys, "value"), keys, "left")
            .withColumn("dtm_filled", F.when(F.col("coverage") != 0, F.coalesce(F.col("dtm"), F.col("value"))))
            .withColumn("land_cover", lc.land_cover_column())
            .drop("value"))


def fill_and_classify(layer_rasters: DataFrame, raster_pixels: DataFrame) -> DataFrame:
    return fill_and_classify_cells(layer_rasters, raster_pixels).select(
        "tile_id", "row", "col", "coverage", "dtm_filled", "land_cover")
