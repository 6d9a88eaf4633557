"""Dropping lines that many documents share, such as menus, notices and signatures.

Lines are compared without white space at their ends and without regard to the case of A-Z.
Each line's hash is counted once per document; lines of too many documents are dropped in all
of them but the one with the largest id, and the text is put together again from the rest.
Everything runs in column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointgrid.llm.rows import SPACE, bind, packed, unpacked_with
from pointgrid.session import materialize

MIN_CHARS = 20
MIN_DOCS = 3


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """`docs` with shared lines taken out of `text`, and the long columns n_lines (before) and n_dropped.

    A line counts as shared if its compared form has `min_chars` code points or more and stands in
    `min_docs` documents or more. Rows of one id are one document, also those of a null id, which
    is less than any other. A null or empty text is one empty line. Columns of the two names are
    replaced.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    key = F.translate(F.btrim("line", F.lit(SPACE)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    # two hashes, 96 bits together, stand for a line; a row is known by its id and its text's hash
    long_lines = materialize(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(lines).alias("at", "line"))
        .withColumn("key", key).where(F.char_length("key") >= min_chars)
        .select("doc_id", "text_hash", "at", F.xxhash64("key").alias("h1"), F.hash("key").alias("h2")), "lines")
    shared = (long_lines.groupBy("h1", "h2", "doc_id").agg(F.lit(1).alias("one"))
              .groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("keeper"))
              .where(F.col("docs") >= min_docs).drop("docs"))
    gone = (long_lines.join(shared, ["h1", "h2"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
            .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(F.collect_set("at").alias("_gone")))
    # the written table has a known size, so a short one is sent to all tasks instead of moving the texts
    gone = materialize(gone, "shared-lines")
    joined = packed(docs, "doc_id", "text", F.xxhash64("text").alias("_text_hash")).join(
        gone, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")), "left")

    def rest(x: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(x) - 1), F.col("_gone"))
        return F.array_join(F.transform(left, lambda i: F.get(x, i)), "\n")

    return unpacked_with(joined, docs.columns, {
        "text": F.when(F.col("_gone").isNull(), F.coalesce("text", F.lit("")))
                 .otherwise(bind(lines, rest)),
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.coalesce(F.size("_gone"), F.lit(0)).cast("long")})
