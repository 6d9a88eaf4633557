"""Coverage, gap filling, land cover, canopy height and class bands on a per-cell layer table.

Input is the dense per-cell layer table (one row per grid cell, a nullable column per
layer). Everything but the gap fill and the band numbering is a projection, so it runs
inside the same generated code as the scan of that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointgrid.functions import codes
from pointgrid.operators.nearest import nearest_fill
from pointgrid.operators.surfaces import tasks_for
from pointgrid.session import ensure_checkpoint_dir, materialize


def mask_columns():
    """The eleven presence masks: the class code where the layer has a value, else 0."""
    return [F.when(F.col(layer).isNotNull(), F.lit(code)).otherwise(F.lit(0)).cast("short").alias(f"m{code}")
            for code, layer in codes.MASK_LAYERS.items()]


def presence_masks(layers: DataFrame, keys=("tile_id", "cx", "cy")) -> DataFrame:
    return layers.select(*keys, *mask_columns())


def coverage_column():
    """Largest class code with a value in the cell (overlaying masks in code order), 0 for none."""
    return F.greatest(*[F.col(f"m{c}") for c in codes.MASK_LAYERS]).cast("short")


def with_coverage(layers: DataFrame) -> DataFrame:
    return layers.select("*", *mask_columns()).withColumn("coverage", coverage_column())


def coverage_mask(layers: DataFrame, keys=("tile_id", "cx", "cy")) -> DataFrame:
    return with_coverage(layers).select(*keys, "coverage")


def ground_split_column(tolerance: float = codes.GROUND_TOLERANCE):
    """2 where the raw terrain is within `tolerance` of the surface, else 1 where there is
    terrain or unclassified returns, else 0."""
    near = (F.col("dtm").isNotNull() & F.col("dsm").isNotNull()
            & (F.abs(F.col("dsm") - F.col("dtm")) <= F.lit(tolerance + codes.GROUND_TOLERANCE_SLACK)))
    return (F.when(near, F.lit(2))
            .when(F.col("dtm").isNotNull() | F.col("pnc").isNotNull(), F.lit(1))
            .otherwise(F.lit(0)).cast("short"))


def tallest_column():
    """Code of the highest of lvm, mvm, hvm, bm (lowest code on ties), null if all are null."""
    top = F.greatest(*[F.col(layer) for layer in codes.TALL_LAYERS.values()])
    expr = None
    for code, layer in codes.TALL_LAYERS.items():
        cond = F.col(layer) == top
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.cast("short")


def ground_split(layers: DataFrame, keys=("tile_id", "cx", "cy"), tolerance: float = codes.GROUND_TOLERANCE):
    return layers.select(*keys, ground_split_column(tolerance).alias("base"))


def tallest_class(layers: DataFrame, keys=("tile_id", "cx", "cy")) -> DataFrame:
    return layers.select(*keys, tallest_column().alias("tallest"))


def land_cover_column(tolerance: float = codes.GROUND_TOLERANCE):
    """Tallest vegetation/building class, else the ground split. Values 0 to 6 only."""
    return F.coalesce(tallest_column(), ground_split_column(tolerance)).cast("short")


def land_cover(layers: DataFrame, keys=("tile_id", "cx", "cy"), tolerance: float = codes.GROUND_TOLERANCE):
    return layers.select(*keys, land_cover_column(tolerance).alias("land_cover"))


def fill_nearest(layers: DataFrame, by=("tile_id",), x="cx", y="cy", only_covered: bool = False,
                 block: int = 8) -> DataFrame:
    """Every cell with its raw terrain, or the terrain of the nearest cell that has one.

    Returns keys, filled and d2 (0 for cells with their own terrain, null without donor).
    With only_covered, gaps where no surface class has returns are not searched, since
    masking would blank them anyway.
    """
    cell = list(by) + [x, y]
    # The search reads the layers for its targets and donors and once more to join the
    # result back; written once, the layers are computed once.
    ensure_checkpoint_dir(layers.sparkSession)
    base = materialize(layers.select(*cell, "dtm", *(["coverage"] if only_covered else [])), "fill-layers")
    found = gap_values(base, by, x, y, only_covered, block)
    tasks = tasks_for(base.sparkSession, base.count())
    return (base.select(*cell, "dtm").repartition(tasks, *cell)
            .join(found.repartition(tasks, *cell), cell, "left")
            .select(*cell, *filled_columns()))


def gap_values(layers: DataFrame, by=("tile_id",), x="cx", y="cy", only_covered: bool = False,
               block: int = 8) -> DataFrame:
    """For the gap cells only (no raw terrain): keys, x, y, the nearest donor's value and d2.

    Gaps of groups without any donor give no row. Joining this to the layer table once,
    with `filled_columns`, gives the filled terrain.
    """
    cell = list(by) + [x, y]
    donors = layers.filter(F.col("dtm").isNotNull()).select(*cell, F.col("dtm").alias("value"))
    gaps = layers.filter(F.col("dtm").isNull())
    if only_covered:
        gaps = gaps.filter(F.col("coverage") != 0)
    return nearest_fill(gaps.select(*cell), donors, keys=by, x=x, y=y, block=block)


def filled_columns():
    """filled and d2 of a layer row left-joined to its `gap_values` row."""
    return [F.coalesce(F.col("dtm"), F.col("value")).alias("filled"),
            F.when(F.col("dtm").isNotNull(), F.lit(0).cast("long")).otherwise(F.col("d2")).alias("d2")]


def mask_uncovered(filled: DataFrame, coverage: DataFrame, keys=("tile_id", "cx", "cy")) -> DataFrame:
    """Filled terrain, blanked where no surface class has returns."""
    return (filled.join(coverage, list(keys))
            .select(*keys, F.when(F.col("coverage") != 0, F.col("filled")).alias("dtm_filled")))


def canopy_height(layers_with_filled: DataFrame, keys=("tile_id", "cx", "cy")) -> DataFrame:
    """Surface minus filled, masked terrain; cells missing either side give no row; not clamped."""
    return (layers_with_filled
            .filter(F.col("dsm").isNotNull() & F.col("dtm_filled").isNotNull())
            .select(*keys, (F.col("dsm") - F.col("dtm_filled")).alias("chm")))


def band_presence(masks: DataFrame) -> DataFrame:
    """Per tile and class 1..6, whether its mask is non-zero anywhere in the tile."""
    per = masks.groupBy("tile_id").agg(
        *[F.max((F.col(f"m{c}") != 0).cast("int")).alias(f"p{c}") for c in codes.BAND_CLASSES])
    stacked = per.select("tile_id", F.inline(F.array(*[
        F.struct(F.lit(c).cast("short").alias("code"), (F.col(f"p{c}") == 1).alias("present"))
        for c in codes.BAND_CLASSES])))
    return stacked


def band_index(presence: DataFrame) -> DataFrame:
    """Band numbers without gaps: code 0 (the combined map) is band 1, present codes follow.

    The window is per tile over at most seven rows, so no group can grow with the data.
    """
    rows = (presence.filter("present").select("tile_id", "code")
            .unionByName(presence.select("tile_id").distinct().withColumn("code", F.lit(0).cast("short"))))
    w = Window.partitionBy("tile_id").orderBy("code")
    return (rows.withColumn("band", F.row_number().over(w).cast("int"))
            .withColumn("n_bands", F.count("*").over(Window.partitionBy("tile_id")).cast("int")))


def class_bands(cells: DataFrame, index: DataFrame) -> DataFrame:
    """Long band stack: band 1 holds land cover, each present class band its mask value.

    `cells` carries land_cover and the masks m1..m6 per cell. The band index has at most
    seven rows per tile; it joins on tile_id after the cells are unpivoted.
    """
    long = cells.select("tile_id", "cx", "cy", F.inline(F.array(
        F.struct(F.lit(0).cast("short").alias("code"), F.col("land_cover").cast("short").alias("value")),
        *[F.struct(F.lit(c).cast("short").alias("code"), F.col(f"m{c}").cast("short").alias("value"))
          for c in codes.BAND_CLASSES])))
    return (long.join(index.select("tile_id", "code", "band"), ["tile_id", "code"])
            .select("tile_id", "band", "code", "cx", "cy", "value"))
