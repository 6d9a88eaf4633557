"""Connected regions of grid cells over a whole survey, of any size and shape.

Cells are labelled inside square blocks first, where a group holds at most one block. Only
labels that touch across a block edge are then merged by Spark, so the iterations move a row
per touching pair of labels and not the cells. A region's label is its first cell: the lowest
cy, then the lowest cx.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointgrid.session import materialize

BLOCK = 256
# One neighbour of each opposite pair: with the other direction added, cells touch at edges and corners.
HALF_NEIGHBOURS = ((1, 0), (-1, 1), (0, 1), (1, 1))
HALF_RANGE = 1 << 31


def cell_number(x: str, y: str):
    """A cell as one long that sorts by cy, then cx (32-bit cell numbers)."""
    return F.shiftleft(F.col(y), 32) + F.col(x) + F.lit(HALF_RANGE)


def label_block(cells: pd.DataFrame) -> pd.DataFrame:
    """Cells of one block with the least cell number of the region each belongs to inside the block."""
    cells = cells.sort_values("cell", ignore_index=True)
    x, y = (cells[c].to_numpy() - cells[c].min() + 1 for c in ("cx", "cy"))
    at = np.full((y.max() + 2, x.max() + 2), -1)
    at[y, x] = np.arange(len(cells))
    pairs = [np.stack([np.arange(len(cells)), at[y + j, x + i]]) for i, j in HALF_NEIGHBOURS]
    a, b = np.concatenate(pairs, axis=1)
    a, b = a[b >= 0], b[b >= 0]
    label = np.arange(len(cells))
    while (label[a] != label[b]).any():
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        np.minimum.at(label, high, low)
        while (label[label] != label).any():
            label = label[label]
    return cells.assign(label=cells["cell"].to_numpy()[label])


def merged_labels(links: DataFrame) -> DataFrame:
    """For links (a, b) between labels: each label that isn't the least of its component, and that least one.

    Each round links every label's greater neighbours, then its lesser ones, to the least label it
    knows. The links end as stars around the least labels, after about as many rounds as the
    logarithm of a component's size.
    """
    def star(links, greater):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if greater else links
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        found = both.join(least, "a")
        if greater:
            found = found.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        else:
            found = found.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
                least.select("a", F.col("low").alias("b")))
        return found.filter("a != b").distinct()

    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        links = materialize(links, "region-links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("label"), F.col("b").alias("first"))
        before = now
        links = star(star(links, True), False)


def connected_cells(cells: DataFrame, block: int = BLOCK) -> DataFrame:
    """Cells (cx, cy and other columns, each cell once) with first_cx and first_cy, the first cell of their region."""
    own = cells.select("cx", "cy", cell_number("cx", "cy").alias("cell"))
    group = [F.floor(F.col(c) / F.lit(block)) for c in ("cx", "cy")]
    labelled = materialize(own.groupBy(*group).applyInPandas(
        label_block, "cx long, cy long, cell long, label long"), "region-cells")
    edge = labelled.filter(" or ".join(f"pmod({c}, {block}) in (0, {block - 1})" for c in ("cx", "cy")))
    step = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in HALF_NEIGHBOURS])
    beside = (edge.select(F.col("label").alias("a"), "cx", "cy", F.inline(step))
              .select("a", (F.col("cx") + F.col("i")).alias("cx"), (F.col("cy") + F.col("j")).alias("cy")))
    links = beside.join(edge.select("cx", "cy", F.col("label").alias("b")), ["cx", "cy"]).filter("a != b").select("a", "b")
    first = F.coalesce("first", "label")
    named = (labelled.join(merged_labels(links), "label", "left")
             .select("cx", "cy", (first.bitwiseAND(F.lit(2 * HALF_RANGE - 1)) - F.lit(HALF_RANGE)).alias("first_cx"),
                     F.shiftright(first, 32).alias("first_cy")))
    return cells.join(named, ["cx", "cy"])
