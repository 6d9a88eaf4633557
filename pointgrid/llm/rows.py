"""Helpers shared by the corpus jobs: words, row numbers over a whole table, bound values."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointgrid.session import materialize

SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text (runs without ASCII white space); an empty array for null."""
    inner = F.btrim(text, F.lit(SPACE))
    return F.when(inner != "", F.split(inner, f"[{SPACE}]+")).otherwise(F.array().cast("array<string>"))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often `body` uses it.

    The optimiser may copy an expression into the function that reads it, where it would be
    computed again for every element; the variable of a higher-order function is never copied.
    """
    return F.transform(F.array(value), body)[0]


def with_row_numbers(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """`df` with gapless row numbers from 0 in the given order, as the long column `name`.

    One range shuffle; no task sees more than its range. The rows are written once with their
    position in their partition, so a lost executor can't renumber them; then the partitions'
    first numbers (one row per partition) are added. Rows equal in `order` come in any order.
    """
    placed = materialize(
        df.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn(name, F.monotonically_increasing_id()), "numbered")
    # the identifiers count from 0 within a partition, whose number stands in the upper 31 bits
    part = F.shiftright(F.col(name), 33)
    counts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    return (placed.withColumn("_part", part).join(F.broadcast(firsts), "_part")
            .withColumn(name, F.col("_first") + F.col(name).bitwiseAND(F.lit((1 << 33) - 1)))
            .select(*[F.col(f"`{c}`") for c in df.columns if c != name], name))


def packed(docs: DataFrame, *used: str) -> DataFrame:
    """`docs` as one struct column `_row` beside the columns that a job reads.

    A job can then add columns of any name; `unpacked` gives the rows back as they were.
    """
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), *used)


def unpacked(df: DataFrame) -> DataFrame:
    return df.select("_row.*")


def unpacked_with(df: DataFrame, columns: list[str], new: dict[str, Column]) -> DataFrame:
    """The rows of a packed table, which had `columns`, with the columns `new` added or replaced."""
    kept = [new[c].alias(c) if c in new else F.col(f"_row.`{c}`").alias(c) for c in columns]
    return df.select(*kept, *[value.alias(c) for c, value in new.items() if c not in columns])
