"""Exact nearest-neighbour search with no distance limit, as equi-joins on blocks.

Filling a terrain gap from the nearest valued cell "at any distance", or falling back to
the nearest ground point of a tile, has no natural join key.

Near donors are found in three rounds of growing block width. A target meets the donors of its
own and the eight surrounding blocks. Whatever is outside them is more than a width away, so the
best one met is exact, ties included, when it is no farther than that.

For the other targets, in wide gaps, whole blocks of targets look for whole blocks of donors:

1. Targets and donors are bucketed into square blocks, each with the bounding box of its
   rows. Coarser levels merge 4 x 4 blocks, up to a level at which every group fits into
   neighbouring blocks.
2. From the coarsest level down, each block of targets keeps the donor blocks that could hold
   a nearest donor: those whose box is no farther than the farthest point of the best one.
3. Donors of the blocks left meet a block of targets as a whole. A donor goes if another one
   is nearer to all four corners of the targets' box: it is then nearer to all of the box.
4. Each target compares the donors that its block kept, ties included.

How many donors a block keeps depends on its own width, not on its distance from them: of a
long straight shore, only the stretch opposite the block. So a cell compares no more donors
as the gap around it widens.

On integer grids, one shuffle deals squares of cells with the donors around them to tasks, which find
all near donors at once. For the wide gaps, donors are first reduced to valued cells with at least one 4-neighbour
that is not valued: an interior donor can never be nearest, because the neighbour one
step towards the target is strictly closer.

Each round writes its result to the session's checkpoint folder. That cuts the lineage and
lets a lost executor be replaced without computing earlier rounds again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from operator import and_, or_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pointgrid.operators.surfaces import tasks_for
from pointgrid.session import materialize

NEIGHBOURS4 = ((1, 0), (-1, 0), (0, 1), (0, -1))
# On grids, donors up to so many cells away are found within squares of 2^9 x 2^9 cells and their surroundings.
NEAR = 64
SQUARE_BITS = 9
BLOCKS9 = tuple((i, j) for i in (-1, 0, 1) for j in (-1, 0, 1))


def _offsets(pairs):
    return F.array(*[F.struct(F.lit(a).cast("long").alias("_ox"), F.lit(b).cast("long").alias("_oy"))
                     for a, b in pairs])


def boundary_donors(donors: DataFrame, keys=("tile_id",), x="cx", y="cy") -> DataFrame:
    """Donor cells that have at least one 4-neighbour which is not a donor.

    One aggregation decides it: each donor row meets the rows its four neighbours emit
    towards it, and a donor reached from fewer than four sides is on the boundary.
    Other columns of `donors` (the payload) ride along on the donor's own row.
    """
    k = list(keys)
    payload = [c for c in donors.columns if c not in k + [x, y]]
    own = donors.select(*k, x, y, *payload, F.lit(1).alias("_self"), F.lit(0).alias("_nb"))
    nb = (donors.select(*k, x, y, F.inline(_offsets(NEIGHBOURS4)))
          .select(*k, (F.col(x) + F.col("_ox")).alias(x), (F.col(y) + F.col("_oy")).alias(y),
                  F.lit(0).alias("_self"), F.lit(1).alias("_nb")))
    cells = (own.unionByName(nb, allowMissingColumns=True)
             .groupBy(*k, x, y)
             .agg(F.max("_self").alias("_self"), F.sum("_nb").alias("_nb"),
                  *[F.max(c).alias(c) for c in payload]))
    return cells.filter((F.col("_self") == 1) & (F.col("_nb") < 4)).select(*k, x, y, *payload)


def boxes(rows: DataFrame, k: list, side: str, level: int) -> DataFrame:
    """Blocks of `level` with the bounding box of their rows, and the numbers of the blocks they merge into."""
    u, v = [F.shiftright(f"{side}{c}", 2 * level).alias(f"{side}{c}") for c in "uv"]
    boxes = rows.groupBy(*k, u, v).agg(*[f(f"{side}{c}{i}").alias(f"{side}{c}{i}")
                                         for c in "xy" for i, f in enumerate((F.min, F.max))])
    return boxes.select("*", *[F.shiftright(f"{side}{c}", 2).alias(f"{side}{c}_up") for c in "uv"])


def _gap(c: str, far: bool):
    """Least, or greatest, distance along one axis between the boxes of a pair of blocks."""
    t0, t1, d0, d1 = (F.col(f"_t{c}0"), F.col(f"_t{c}1"), F.col(f"_d{c}0"), F.col(f"_d{c}1"))
    return F.greatest(d1 - t0, t1 - d0) if far else F.greatest(d0 - t1, t0 - d1, F.lit(0))


def block_pairs(t: DataFrame, d: DataFrame, k: list) -> DataFrame:
    """For each block of targets (with its box), the donor blocks that may hold a nearest donor of one of them."""
    spans = (t.select(*k, F.col("_tu").alias("u"), F.col("_tv").alias("v"))
             .unionByName(d.select(*k, F.col("_du").alias("u"), F.col("_dv").alias("v")))
             .groupBy(*k).agg(F.greatest(F.max("u") - F.min("u"), F.max("v") - F.min("v")).alias("n")))
    top = ((spans.agg(F.max("n")).first()[0] or 0).bit_length() + 1) // 2
    block = [*k, "_tu", "_tv"]
    pairs = (boxes(t, k, "_t", top).select("*", F.inline(_offsets(BLOCKS9)))
             .select(*block, *[f"_t{c}{i}" for c in "xy" for i in (0, 1)],
                     (F.col("_tu") + F.col("_ox")).alias("_du"), (F.col("_tv") + F.col("_oy")).alias("_dv"))
             .join(boxes(d, k, "_d", top).select(*k, "_du", "_dv"), [*k, "_du", "_dv"]))
    for level in reversed(range(top)):
        up = pairs.select(*k, *[F.col(c).alias(f"{c}_up") for c in ("_tu", "_tv", "_du", "_dv")])
        pairs = (up.join(boxes(t, k, "_t", level), [*k, "_tu_up", "_tv_up"])
                 .join(boxes(d, k, "_d", level), [*k, "_du_up", "_dv_up"])
                 .withColumn("_least", _gap("x", False) * _gap("x", False) + _gap("y", False) * _gap("y", False))
                 .withColumn("_most", _gap("x", True) * _gap("x", True) + _gap("y", True) * _gap("y", True))
                 .withColumn("_bound", F.min("_most").over(Window.partitionBy(*block)))
                 .filter(F.col("_least") <= F.col("_bound")))
    return pairs.select(*block, "_du", "_dv", *[f"_t{c}{i}" for c in "xy" for i in (0, 1)])


def rivals(pairs: DataFrame, donors: DataFrame, k: list) -> DataFrame:
    """The donors that are nearest to some place in a block's box, and few others.

    Whatever is nearer to a donor than to another one lies in a half-plane, so it holds for
    the box if it holds for the four corners. The rivals tried are the nearest donors of the corners.
    """
    corners = [(f"_tx{i}", f"_ty{j}") for i in (0, 1) for j in (0, 1)]

    def d2(corner, x, y):
        return (F.col(corner[0]) - x) * (F.col(corner[0]) - x) + (F.col(corner[1]) - y) * (F.col(corner[1]) - y)

    block = Window.partitionBy(*k, "_tu", "_tv")
    near = pairs.join(donors, [*k, "_du", "_dv"])
    near = near.select("*", *[F.min(F.struct(d2(c, F.col("_dx"), F.col("_dy")).alias("d2"), F.col("_dx").alias("x"),
                                             F.col("_dy").alias("y"))).over(block).alias(f"_best{i}")
                              for i, c in enumerate(corners)])
    # The margin keeps donors that only rounding makes farther.
    beaten = [reduce(and_, [d2(c, F.col(f"_best{i}.x"), F.col(f"_best{i}.y"))
                            < d2(c, F.col("_dx"), F.col("_dy")) * F.lit(1 - 1e-12) for c in corners])
              for i in range(len(corners))]
    return near.filter(~reduce(or_, beaten)).select(*k, "_tu", "_tv", *[c for c in donors.columns if c not in (*k, "_du", "_dv")])


def with_distance(met: DataFrame, xy: tuple) -> DataFrame:
    ox, oy = F.col("_dx") - F.col(xy[0]), F.col("_dy") - F.col(xy[1])
    return met.withColumn("_d2", ox * ox + oy * oy)


def first_donor(met: DataFrame, target: list, xy: tuple, order: list, payload: list) -> DataFrame:
    """The nearest of the donors that each target met: target columns, payload and d2 (null if it met none)."""
    first = F.when(F.col("_d2").isNotNull(), F.struct("_d2", *[f"_o_{c}" for c in order], *[f"_p_{c}" for c in payload]))
    return (with_distance(met, xy).groupBy(*target).agg(F.min(first).alias("_first"))
            .select(*target, *[F.col(f"_first._p_{c}").alias(c) for c in payload], F.col("_first._d2").alias("d2")))


def first_cell(met: DataFrame, target: list, xy: tuple) -> DataFrame:
    """The same on a grid, ties to the lowest y, then x: the order is packed into one long, which needs no sort."""
    ox, oy = F.col("_dx") - F.col(xy[0]), F.col("_dy") - F.col(xy[1])
    rank = F.col("_d2") * F.lit(1 << 22) + (oy + F.lit(1 << 20)) * F.lit(2) + (ox > 0).cast("long")
    best = with_distance(met, xy).withColumn("_rank", rank).groupBy(*target).agg(
        F.min("_rank").alias("_rank"), F.min_by("_p_value", "_rank").alias("value"))
    return best.select(*target, "value", F.shiftright("_rank", 22).alias("d2"))


def nearest_search(targets: DataFrame, donors: DataFrame, keys=("tile_id",), target_id=("cx", "cy"),
                   target_xy=("cx", "cy"), donor_xy=("dx", "dy"), order=(), payload=("value",),
                   block: float = 8.0) -> DataFrame:
    """Nearest donor of the same group for every target.

    targets: keys + target_id + target_xy columns; donors: keys + donor_xy + order + payload.
    Ties on distance go to the smallest `order` tuple. Returns keys + target_id + payload +
    d2 for every target whose group has a donor. `block` is the width of the blocks that search
    as a whole; donors up to twice as far are found before that.
    """
    k, (tx, ty), (dx, dy) = list(keys), target_xy, donor_xy
    target = list(dict.fromkeys([*k, *target_id, tx, ty]))
    out = [*k, *target_id, *payload, "d2"]

    def first(met):
        return first_donor(met, target, target_xy, list(order), list(payload))

    d = materialize(donors.select(*k, F.col(dx).alias("_dx"), F.col(dy).alias("_dy"),
                                  *[F.col(c).alias(f"_o_{c}") for c in order],
                                  *[F.col(c).alias(f"_p_{c}") for c in payload]), "nearest-donors")
    left, found = targets.select(*target), []
    for width in (block / 2, block, 2 * block):
        around = (left.select("*", *numbered("_t", tx, ty, width)).select("*", F.inline(_offsets(BLOCKS9)))
                  .select(*target, (F.col("_tu") + F.col("_ox")).alias("_du"), (F.col("_tv") + F.col("_oy")).alias("_dv")))
        met = around.join(d.select("*", *numbered("_d", "_dx", "_dy", width)), [*k, "_du", "_dv"], "left")
        best = materialize(first(met), "nearest-round")
        settled = F.coalesce(F.col("d2") <= F.lit(float(width) ** 2), F.lit(False))
        found.append(best.filter(settled).select(*out))
        left = best.filter(~settled).select(*target)
        if left.isEmpty():
            return reduce(DataFrame.unionByName, found)

    far = far_donors(left, d, k, target_xy, block, first)
    return reduce(DataFrame.unionByName, [*found, far.select(*out)])


def numbered(side: str, x: str, y: str, width: float) -> list:
    """The numbers of the block of `width` that holds (x, y)."""
    return [F.floor(F.col(c) / F.lit(float(width))).cast("long").alias(f"{side}{n}") for n, c in (("u", x), ("v", y))]


def far_donors(left: DataFrame, d: DataFrame, k: list, xy: tuple, block: float, first: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What `first` makes of the targets `left`, each beside all donors of `d` that may be its nearest."""
    def blocks(rows, side, x, y):
        own = [F.col(c).alias(f"{side}{n}{i}") for n, c in (("x", x), ("y", y)) for i in (0, 1)]
        return materialize(boxes(rows.select(*k, f"{side}u", f"{side}v", *own), k, side, 0), "nearest-blocks")

    t, d = left.select("*", *numbered("_t", *xy, block)), d.select("*", *numbered("_d", "_dx", "_dy", block))
    kept = rivals(block_pairs(blocks(t, "_t", *xy), blocks(d, "_d", "_dx", "_dy"), k), d, k)
    return materialize(first(t.join(kept, [*k, "_tu", "_tv"])), "nearest-far")


def nearest_in_square(tx: np.ndarray, ty: np.ndarray, dx: np.ndarray, dy: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each target the number of its nearest donor and the squared distance; -1 and 0 if none is within NEAR cells.

    Places are whole numbers from 0 to 1023. Ties go to the lowest y, then x, and of donors in one place to the last.
    """
    wide, high = max(tx.max(), dx.max(initial=0)) + 1, max(ty.max(), dy.max(initial=0)) + 1
    number = np.full((wide, high), -1, np.int32)
    number[dx, dy] = np.arange(len(dx))
    y = np.arange(high)
    # the nearest donor of each column, seen from each of its cells
    below = np.maximum.accumulate(np.where(number >= 0, y, -2048), axis=1)
    above = np.minimum.accumulate(np.where(number >= 0, y, 4096)[:, ::-1], axis=1)[:, ::-1]
    near = np.where(y - below <= above - y, below, above)
    # distance, y and x in one number, which orders donors
    column = ((near - y) ** 2 << 20) + (np.clip(near, 0, high - 1) << 10)
    best, left = np.full(len(tx), NEAR * NEAR + 1 << 20), np.arange(len(tx))
    for step in range(min(NEAR + 1, wide)):
        left = left[best[left] >> 20 >= step * step]
        for x in {-step, step}:
            at = tx[left] + x
            some = left[(at >= 0) & (at < wide)]
            at = tx[some] + x
            best[some] = np.minimum(best[some], column[at, ty[some]] + (step * step << 20) + at)
    d2 = best >> 20
    found = d2 <= NEAR * NEAR
    return np.where(found, number[np.where(found, best & 1023, 0), np.where(found, best >> 10 & 1023, 0)], -1), np.where(found, d2, 0)


def near_values(targets: DataFrame, donors: DataFrame, k: list, x: str, y: str, value: str) -> DataFrame:
    """keys, x, y, value and d2 of every target; value and d2 are null if no donor is within NEAR cells.

    Squares of cells go to tasks whose number grows with the cells, each with the donors around it.
    """
    def around(c, far):
        return F.explode(F.sequence(F.shiftright(F.col(c) - far, SQUARE_BITS), F.shiftright(F.col(c) + far, SQUARE_BITS)))

    def dealt(rows, far):
        return rows.select("*", around(x, far).alias("_u")).select("*", around(y, far).alias("_v"))

    cells = dealt(targets.select(*k, x, y, F.lit(True).alias("_gap")), 0).unionByName(
        dealt(donors.select(*k, x, y, value, F.lit(False).alias("_gap")), NEAR), allowMissingColumns=True)
    tasks = tasks_for(targets.sparkSession, targets.count() + donors.count())

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if not (held := list(batches)):
            return
        done = []
        for _, square in pd.concat(held, ignore_index=True).groupby([*k, "_u", "_v"], sort=False):
            gap = square["_gap"].to_numpy(bool)
            if gap.any():
                px, py = [(square[c] - square[c].min()).to_numpy(int) for c in (x, y)]
                values = square[value].to_numpy()[~gap]
                # of repeated donors the largest value counts
                order = np.argsort(values, kind="stable") if np.bincount(px[~gap] << 10 | py[~gap]).max(initial=0) > 1 else slice(None)
                found, d2 = nearest_in_square(px[gap], py[gap], px[~gap][order], py[~gap][order])
                done.append(square.loc[gap, [*k, x, y]].assign(**{value: np.append(values[order], np.nan)[found],
                                                                  "d2": pd.arrays.IntegerArray(d2, found < 0)}))
        if done:
            yield pd.concat(done).drop_duplicates([*k, x, y])

    schema = T.StructType([*[targets.schema[c] for c in (*k, x, y)], T.StructField(value, donors.schema[value].dataType), T.StructField("d2", T.LongType())])
    return cells.repartition(tasks, *k, "_u", "_v").mapInPandas(fill, schema)


def nearest_fill(targets: DataFrame, donors: DataFrame, keys=("tile_id",), x: str = "cx", y: str = "cy",
                 value: str = "value", block: int = 8) -> DataFrame:
    """For each target grid cell, the value of the nearest donor cell of the same group.

    targets: keys + (x, y); donors: keys + (x, y, value). Distance is squared Euclidean in
    cell units; ties go to the lowest y, then the lowest x of the donor. Returns keys, x, y,
    value and d2 (bigint) for every target whose group has a donor. Distances must stay below 2^20 cells along each axis;
    a longer one overflows and stops the job instead of giving a wrong cell.
    """
    k = list(keys)
    near = materialize(near_values(targets, donors.select(*k, x, y, value), k, x, y, value), "nearest-near")
    left = near.where("d2 is null").select(*k, x, y)
    if left.isEmpty():
        return near
    rest = donors.select(*k, x, y, value)
    if k:
        rest = rest.join(left.select(*k).distinct(), k, "left_semi")
    d = materialize(boundary_donors(rest, keys, x, y).select(*k, F.col(x).alias("_dx"), F.col(y).alias("_dy"), F.col(value).alias("_p_value")),
                    "nearest-donors")
    far = far_donors(left, d, k, (x, y), block, lambda met: first_cell(met, [*k, x, y], (x, y)))
    return near.where("d2 is not null").unionByName(far.withColumnRenamed("value", value))
