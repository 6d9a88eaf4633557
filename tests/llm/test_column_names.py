"""Corpus jobs give back every column that they don't document as theirs, whatever its name."""

from __future__ import annotations

import pytest

from pointgrid.llm import line_dedup, sharding

NAMES = ["_part", "_rest", "_number", "_place", "_first", "_rows", "_row", "_id", "_hash", "_gone", "_text_hash", "key", "number", "a.b"]


@pytest.mark.parametrize("job", [lambda d: sharding.shard_rows(d, 3), line_dedup.drop_shared_lines], ids=["sharding", "line_dedup"])
def test_other_columns_stay(spark, job):
    line = "a line that every text has"
    rows = [(k, f"{line}\n{k}", *[f"{name} {k}" for name in NAMES]) for k in range(5)]
    got = job(spark.createDataFrame(rows, ["doc_id", "text", *NAMES])).collect()
    assert sorted((r["doc_id"], *[r[name] for name in NAMES]) for r in got) == [(r[0], *r[2:]) for r in rows]
