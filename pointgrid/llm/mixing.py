"""Mixing sources to target weights.

Each source's words are counted over the whole corpus. The corpus's words are then shared out
to the sources by weight, no source getting more than a set multiple of what it has. The rate
target / size says how often its documents are repeated: each is taken floor(rate) times, and
once more with the rate's fraction as probability, drawn from a hash of the document's id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointgrid.llm.rows import WORD, packed, unpacked, with_row_numbers
from pointgrid.session import materialize

MAX_REPEATS = 3.0


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(docs: DataFrame, weights: list[float], source: str = "source") -> DataFrame:
    """One row (source, weight) per source: `weights` repeated over the sources by code point, null last."""
    # the default order of strings is by UTF-8 bytes, which is the order of code points
    numbered = with_row_numbers(docs.select(F.col(source).alias("source")).distinct(),
                                [F.col("source").asc_nulls_last()], "rank")
    listed = F.array(*[F.lit(float(w)) for w in weights])
    return numbered.select("source", F.get(listed, F.pmod("rank", F.lit(len(weights))).cast("int")).alias("weight"))


def source_targets(docs: DataFrame, size: Column, weights: DataFrame, source: str = "source",
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """One row (source, source_size, target) per source of `docs`.

    The targets share the total size by weight. One that exceeds `max_repeats` times its
    source's size stops there and the excess goes to the others by weight, until none is above.
    A source without a weight, with a null or a negative one gets the target 0; so does an
    empty source. `weights` holds each source once.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size"))
    w = weights.select(F.col("source").alias("_source"), "weight")
    table = materialize(
        sizes.join(w, F.col("source").eqNullSafe(F.col("_source")), "left")
        .select("source", "source_size", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"),
                (F.col("source_size") * max_repeats).alias("most")), "source-sizes")
    total = table.agg(F.sum("source_size")).first()[0] or 0
    # what one unit of weight gets; it only grows, and each pass stops at least one more source
    unit, stopped = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(unit) >= F.col("most")
        s = table.agg(F.count_if(full).alias("n"), F.sum(F.when(full & (F.col("weight") > 0), F.col("most"))).alias("most"),
                      F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if s["n"] == stopped or not s["weight"]:
            break
        unit, stopped = max(unit, (total - (s["most"] or 0.0)) / s["weight"]), s["n"]
    share = F.when(F.col("weight") > 0, F.least("most", F.col("weight") * F.lit(unit))).otherwise(0.0)
    return table.select("source", "source_size", share.alias("target"))


def with_copies(docs: DataFrame, targets: DataFrame, source: str = "source", doc_id: str = "doc_id",
                seed: int = 42) -> DataFrame:
    """`docs` with source_size and target of their source and `copies`, how often the mix takes each.

    Rows of one id get the same draw, a null id included; columns of the three names are
    replaced. `targets` is a small table as written, so Spark broadcasts it if its size is
    under the session's limit, and else joins by source and splits the large ones.
    """
    t = targets.select(F.col("source").alias("_source"), F.col("source_size").alias("_size"), F.col("target").alias("_target"))
    rate = F.when(F.col("_size") > 0, F.col("_target") / F.col("_size")).otherwise(0.0)
    # 53 bits of the hash as a number in [0, 1)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id)), 11) / F.lit(float(1 << 53))
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    joined = docs.join(t, F.col(source).eqNullSafe(F.col("_source")), "left")
    return (joined.withColumns({"source_size": F.col("_size"), "target": F.col("_target"), "copies": copies})
            .drop("_source", "_size", "_target"))


def mix(docs: DataFrame, weights: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: each row of `docs` as often as the mix takes it, columns as given."""
    targets = source_targets(docs, word_count(F.col("text")), weights, max_repeats=max_repeats)
    taken = with_copies(packed(docs, "source", "doc_id"), targets).where("copies > 0")
    return unpacked(taken.select("_row", F.explode(F.sequence(F.lit(1), F.col("copies")))))
