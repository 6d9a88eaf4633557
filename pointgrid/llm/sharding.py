"""Shuffling a corpus into shards with a permutation that anybody can recompute.

Rows are numbered over the whole table in the order of their ids. A Feistel network permutes
the numbers; since it works on a power of four, numbers that land outside the table are
permuted again until they land inside (cycle walking). The permuted number p gives the shard
p mod n and the slot p div n, so shards differ by one row at most, and where a row lies can be
computed from its number, the row count and the seed alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointgrid.llm.rows import packed, unpacked_with, with_row_numbers

ROUNDS = 6


def permute(numbers: np.ndarray, n_rows: int, seed: int) -> np.ndarray:
    """The permuted position of each row number of a table of `n_rows` rows."""
    half = np.uint64(max(1, (max(n_rows - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.SeedSequence(seed).generate_state(ROUNDS, np.uint64)
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for key in keys:
            mixed = (right + key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= n_rows]
    return out.astype(np.int64)


def shard_rows(df: DataFrame, n_shards: int, seed: int = 42, key: str = "doc_id") -> DataFrame:
    """`df` with the int column `shard` and the long column `slot`, gapless from 0 in each shard.

    Every row gets a place of its own. Rows of one key are told apart by a hash of all their
    columns and take neighbouring numbers; equal rows are interchangeable. A null key comes
    first. Columns named shard or slot are replaced.
    """
    rest = F.xxhash64(*[F.col(f"`{c}`") for c, kind in df.dtypes if "map<" not in kind])  # maps have no hash
    rows = packed(df, F.col(f"`{key}`").alias("key"), rest.alias("rest"))
    numbered = with_row_numbers(rows, [F.col("key"), F.col("rest")], "number")
    n_rows = numbered.count()

    @F.pandas_udf("long")
    def place(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), n_rows, seed))

    return unpacked_with(numbered.withColumn("place", place("number")), df.columns, {
        "shard": F.pmod("place", F.lit(n_shards)).cast("int"), "slot": F.floor(F.col("place") / n_shards).cast("long")})
