"""Radius gridding: surface, terrain and class layers from points.

A point does not feed only the cell containing it: it reaches every cell whose centre lies
strictly within `radius_factor * res` of it (about 12.6 cells for factor 2). We expand each
point into the fixed set of cell offsets it can reach, test the exact distance, and then
aggregate by cell. Every layer (surface maximum, inverse-distance terrain, the ten class
maxima, point counts) comes out of one aggregation over one expansion, so the points are
read and shuffled once for all twelve layers.

Spatial operators take `by`, the grouping columns that keep grids apart: ("tile_id",)
gives each tile its own grid, () one seamless grid over the whole survey.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointgrid.functions import codes
from pointgrid.functions.grid import cell_centre, cell_index, offsets_column, radius_offsets

DEFAULT_RADIUS_FACTOR = 2.0
# Blocks of 2^5 x 2^5 cells are gridded as a whole, and about so many rows by one task.
BLOCK_BITS = 5
ROWS_PER_TASK = 250_000


def reach(points: DataFrame, res: float, radius_factor: float = DEFAULT_RADIUS_FACTOR,
          keep=("tile_id", "point_id", "z", "classification")) -> DataFrame:
    """One row per (point, reached cell) with the squared distance d2 to the cell centre.

    The offsets are a constant array, so the expansion is a narrow `inline` in the same
    stage as the scan; no join and no shuffle.
    """
    offs = radius_offsets(radius_factor)
    r2 = (radius_factor * res) ** 2
    base = points.select(*keep, "x", "y",
                         cell_index("x", res).alias("_cx0"), cell_index("y", res).alias("_cy0"))
    exp = base.select("*", F.inline(offsets_column(offs)))
    cx = F.col("_cx0") + F.col("dx")
    cy = F.col("_cy0") + F.col("dy")
    ddx = F.col("x") - cell_centre(cx, res)
    ddy = F.col("y") - cell_centre(cy, res)
    return (exp.select(*keep, cx.alias("cx"), cy.alias("cy"), (ddx * ddx + ddy * ddy).alias("d2"))
            .filter(F.col("d2") < F.lit(r2)))


def reach_in_blocks(points: DataFrame, tasks: int, res: float, radius_factor: float = DEFAULT_RADIUS_FACTOR, by=("tile_id",),
                    ranges: DataFrame | None = None, repeats: bool = True, limited: bool = False) -> DataFrame:
    """The rows of `reach`, dealt to `tasks` tasks by blocks of cells (_bx, _by), so that cells can be aggregated without another shuffle.

    A point goes to every block that holds a cell within its reach. With `repeats`, repeated records
    are removed there. `ranges` (see `cell_ranges`) adds a row with _in = 1 for each cell of the ranges.
    If `limited`, each point reaches only cells of its own columns cx0..cx1, cy0..cy1; these hold the point's cell.
    """
    k, key = list(by), ["_bx", "_by"]
    far = max(dx for dx, _ in radius_offsets(radius_factor))
    size, r2 = (1 << BLOCK_BITS) - 1, F.lit((radius_factor * res) ** 2)

    def dealt(rows):
        """`rows`, which reach the cells _cx0.._cx1, _cy0.._cy1, once for each block that holds some of them."""
        for b, c in zip(key, ("_cx", "_cy")):
            rows = rows.select("*", F.explode(F.sequence(F.shiftright(f"{c}0", BLOCK_BITS), F.shiftright(f"{c}1", BLOCK_BITS))).alias(b))
        return rows

    def cells(b, c):
        first = F.shiftleft(b, BLOCK_BITS)
        return F.explode(F.sequence(F.greatest(f"{c}0", first), F.least(f"{c}1", first + size)))

    reached = {f"c{c}{i}": cell_index(c, res) + way * far for c in "xy" for i, way in enumerate((-1, 1))}
    if limited:
        reached = {c: (F.greatest if c.endswith("0") else F.least)(cell, c) for c, cell in reached.items()}
    rows = dealt(points.select(*k, "point_id", "z", "classification", "x", "y", F.lit(None).cast("int").alias("_in"),
                               *[cell.alias(f"_{c}") for c, cell in reached.items()]))
    if ranges is not None:
        every = dealt(ranges.select(*k, F.lit(1).alias("_in"), *[F.col(c).alias(f"_{c}") for c in ("cx0", "cx1", "cy0", "cy1")]))
        rows = rows.unionByName(every, allowMissingColumns=True)
    rows = rows.repartition(tasks, *k, *key)
    if repeats:
        rows = rows.dropDuplicates([*k, *key, "point_id", *(["_in"] if ranges is not None else [])])
    ddx, ddy = F.col("x") - cell_centre("cx", res), F.col("y") - cell_centre("cy", res)
    # sequences of plain bounds, unlike nested arrays, are expanded in generated code
    return (rows.select("*", cells("_bx", "_cx").alias("cx")).select("*", cells("_by", "_cy").alias("cy"))
            .select(*k, *key, "point_id", "z", "classification", "_in", "cx", "cy", (ddx * ddx + ddy * ddy).alias("d2"))
            .filter(F.col("_in").isNotNull() | (F.col("d2") < r2)))


def tasks_for(spark, rows: int) -> int:
    """How many tasks share `rows` rows: more rows give more tasks, not larger ones."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def _class_max(code: int):
    return F.max(F.when(F.col("classification") == F.lit(code), F.col("z")))


def _is_ground(ground_classes):
    return F.col("classification").isin(*ground_classes)


def layer_aggregates(reached: DataFrame, by=("tile_id",), layers=codes.ALL_LAYERS,
                     ground_classes=codes.PRODUCT_GROUND_CLASSES, counts: bool = False,
                     extra=()) -> DataFrame:
    """Aggregate reach rows into per-cell layers in a single hash aggregation.

    dsm is the highest z, each class layer the highest z of its class, and dtm the
    inverse-distance mean sum(z/d)/sum(1/d) of ground points, unless a ground point sits
    exactly on the centre, in which case the lowest point id among those wins. With
    by=() that tie-break is the lowest (tile_id, point_id); it needs a struct ordering
    and is resolved in a separate small aggregate over the exact hits only, so the main
    aggregate stays a fast hash aggregate.
    """
    keys = list(by) + ["cx", "cy"]
    g = _is_ground(ground_classes)
    hit = g & (F.col("d2") == 0)
    w = F.when(g & (F.col("d2") > 0), F.lit(1.0) / F.sqrt("d2"))
    aggs = []
    for layer in layers:
        if layer == "dsm":
            aggs.append(F.max("z").alias("dsm"))
        elif layer == "dtm":
            aggs += [F.sum(F.col("z") * w).alias("_swz"), F.sum(w).alias("_sw")]
            if "tile_id" in by:
                aggs.append(F.min_by(F.when(hit, F.col("z")), F.when(hit, F.col("point_id"))).alias("_hz"))
        else:
            aggs.append(_class_max(codes.LAYER_CLASSES[layer]).alias(layer))
    if counts or "dtm" in layers:
        aggs.append(F.count(F.when(g, 1)).alias("n_ground"))
    if counts:
        aggs.append(F.count("*").alias("n_points"))
    aggs += list(extra)
    out = reached.groupBy(*keys).agg(*aggs)
    if "dtm" in layers:
        if "tile_id" not in by:
            hits = (reached.filter(hit).groupBy(*keys)
                    .agg(F.min(F.struct("tile_id", "point_id", "z")).alias("_h"))
                    .select(*keys, F.col("_h.z").alias("_hz")))
            out = out.join(hits, keys, "left")
        out = (out.withColumn("dtm", F.coalesce(F.col("_hz"), F.col("_swz") / F.col("_sw")))
               .drop("_swz", "_sw", "_hz"))
    return out


def surface_model(points: DataFrame, res: float = 1.0, radius_factor: float = DEFAULT_RADIUS_FACTOR,
                  by=("tile_id",)) -> DataFrame:
    """DSM: highest non-noise z reaching each cell. Repeated records cannot change a maximum,
    so this needs no de-duplication shuffle."""
    r = reach(points, res, radius_factor, keep=tuple(by) + ("point_id", "z", "classification"))
    return layer_aggregates(r, by, layers=("dsm",))


def terrain_idw(points: DataFrame, res: float = 1.0, radius_factor: float = DEFAULT_RADIUS_FACTOR,
                ground_classes=codes.PRODUCT_GROUND_CLASSES, by=("tile_id",)) -> DataFrame:
    """Raw DTM: inverse-distance mean of ground heights reaching each cell, before gap filling."""
    ground = points.filter(_is_ground(ground_classes))
    r = reach(ground, res, radius_factor, keep=tuple(by) + ("point_id", "z", "classification"))
    return layer_aggregates(r, by, layers=("dtm",), ground_classes=ground_classes)


def class_surfaces(points: DataFrame, res: float = 1.0, radius_factor: float = DEFAULT_RADIUS_FACTOR,
                   by=("tile_id",)) -> DataFrame:
    """Highest z of each of the ten class layers per reached cell (null where a class is absent)."""
    r = reach(points, res, radius_factor, keep=tuple(by) + ("point_id", "z", "classification"))
    return layer_aggregates(r, by, layers=codes.CLASS_LAYERS)


def radius_point_counts(points: DataFrame, res: float = 1.0, radius_factor: float = DEFAULT_RADIUS_FACTOR,
                        by=("tile_id",)) -> DataFrame:
    """Points reaching each cell, and how many of them are ground (class 2); repeated records count once."""
    r = reach_in_blocks(points, tasks_for(points.sparkSession, points.count()), res, radius_factor, by)
    keys = list(by) + ["cx", "cy"]
    return r.groupBy(*keys, "_bx", "_by").agg(F.count("*").alias("n_points"),
                                              F.count(F.when(F.col("classification") == 2, 1)).alias("n_ground")).drop("_bx", "_by")


def tile_bounds(points: DataFrame) -> DataFrame:
    """Bounding box of each tile's points and its distinct point count."""
    return points.groupBy("tile_id").agg(
        F.min("x").alias("min_x"), F.max("x").alias("max_x"),
        F.min("y").alias("min_y"), F.max("y").alias("max_y"),
        F.min("z").alias("min_z"), F.max("z").alias("max_z"),
        F.count("*").alias("n_points"))


def class_presence(points: DataFrame) -> DataFrame:
    """Per tile, the classes it holds and their point counts."""
    return points.groupBy("tile_id", "classification").agg(F.count("*").alias("n_points"))


def layer_column():
    """The layer name of a point's class, null for classes that build no class layer."""
    expr = None
    for layer in ("dtm",) + codes.CLASS_LAYERS:
        code = codes.LAYER_CLASSES[layer]
        cond = F.col("classification") == F.lit(code)
        expr = F.when(cond, F.lit(layer)) if expr is None else expr.when(cond, F.lit(layer))
    return expr


def derive_grid(points: DataFrame, res: float = 1.0, count: str | None = None) -> DataFrame:
    """Each layer's own grid sized from its points' extent (origin at the minimum x and y).

    dsm takes every (non-noise) point; each class layer only its class. The points are
    read once: each row yields its class layer and the dsm. With `count`, also the number of points under that name.
    """
    per = points.select("tile_id", "x", "y",
                        F.explode(F.array_compact(F.array(F.lit("dsm"), layer_column()))).alias("layer"))
    g = per.groupBy("tile_id", "layer").agg(
        F.min("x").alias("origin_x"), F.max("x").alias("_x1"),
        F.min("y").alias("origin_y"), F.max("y").alias("_y1"), *([F.count("*").alias(count)] if count else []))
    return g.select(
        "tile_id", "layer", "origin_x", "origin_y",
        (F.floor((F.col("_x1") - F.col("origin_x")) / F.lit(float(res))) + 1).cast("long").alias("width"),
        (F.floor((F.col("_y1") - F.col("origin_y")) / F.lit(float(res))) + 1).cast("long").alias("height"),
        F.lit(float(res)).alias("res_x"), F.lit(float(res)).alias("res_y"), *([count] if count else []))


def cell_ranges(points: DataFrame, res: float, by=("tile_id",), count: str | None = None) -> DataFrame:
    """Per group, the range of cells spanned by the points: cx0..cx1, cy0..cy1; with `count`, also their number under that name."""
    return points.groupBy(*by).agg(
        cell_index(F.min("x"), res).alias("cx0"), cell_index(F.max("x"), res).alias("cx1"),
        cell_index(F.min("y"), res).alias("cy0"), cell_index(F.max("y"), res).alias("cy1"),
        *([F.count("*").alias(count)] if count else []))


def clip_to_ranges(cells: DataFrame, ranges: DataFrame, by=("tile_id",)) -> DataFrame:
    """Keep cells inside their group's cell range.

    The range table has one row per group; adaptive execution broadcasts it when small.
    """
    if by:
        j = cells.join(ranges, list(by))
    else:
        # One group means exactly one range row: a proven size bound for a broadcast.
        j = cells.withColumn("_k", F.lit(1)).join(F.broadcast(ranges.withColumn("_k", F.lit(1))), "_k")
    return (j.filter(F.col("cx").between(F.col("cx0"), F.col("cx1"))
                     & F.col("cy").between(F.col("cy0"), F.col("cy1")))
            .drop("cx0", "cx1", "cy0", "cy1", "_k"))


def rasterize_layer(points: DataFrame, layer: str, res: float = 1.0,
                    radius_factor: float = DEFAULT_RADIUS_FACTOR) -> DataFrame:
    """One named layer per tile, clipped to the cell range of that layer's own points.

    `points` are decoded points with units already converted; noise and other classes are
    removed here. dtm is the inverse-distance terrain, every other layer the highest z.
    """
    from pointgrid.sources.points import select_layer

    sel = select_layer(points, layer)
    if layer == "dtm":
        cells = terrain_idw(sel, res, radius_factor).withColumnRenamed("dtm", "value")
    else:
        r = reach(sel, res, radius_factor)
        cells = r.groupBy("tile_id", "cx", "cy").agg(F.max("z").alias("value"))
    clipped = clip_to_ranges(cells, cell_ranges(sel, res))
    return clipped.select("tile_id", "cx", "cy", "value")


def rank_within(df: DataFrame, part, order, limit: int, name: str = "rank") -> DataFrame:
    """Top `limit` rows per group by `order`; plans as a window group limit, which keeps
    only the top rows of each group on the map side before the shuffle."""
    w = Window.partitionBy(*part).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= limit)
