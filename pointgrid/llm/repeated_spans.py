"""Removing passages that occur before, in any document, down to single bytes.

The texts are ranked by prefix doubling: the name of the 2k bytes at a place is made of the
names of the k bytes there and k bytes on, and equal strings have equal names. Spark sorts
places by name and order of occurrence, so that all but the first of a name are repeats.
Sorting every place at every length would move many times the corpus. Two steps avoid it:

1. Among the 32-byte names in each string of LENGTH bytes, the least is the string's anchor.
   Neighbouring strings share anchors, and equal strings have theirs at the same place, so the
   strings of one anchor are sorted as one segment. A segment seen before is a repeat as a whole.
   One whose anchor occurs nowhere else is unique and drops out.
2. What is left are segments that agree with others in part, at the ends of repeats. Only for
   these, the doubling goes on to LENGTH bytes at each place, and the places are sorted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointgrid.session import discard, materialize

LENGTH = 100
ANCHOR = 32
A, B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
PLACE = "doc_id long, text_hash int, at long, n int"


def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The names of joined strings from those of their parts."""
    x = (a ^ (a >> np.uint64(29))) * A + b * B
    return x ^ (x >> np.uint64(32))


def names(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The names of the ANCHOR bytes and of the LENGTH bytes from each place on."""
    x, k = data.astype(np.uint64) + np.uint64(1), 1
    while k < ANCHOR:
        x, k = pair(x[:-k], x[k:]), 2 * k
    short = x
    while 2 * k <= LENGTH:
        x, k = pair(x[:-k], x[k:]), 2 * k
    return short, pair(x[:k - LENGTH], x[LENGTH - k:]) if k < LENGTH else x


def segments(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where the segments of a text begin, how many places they have, their anchors' names and their own."""
    short, long = names(data)
    # the least name with its place; of equal names the first counts
    least, k, width = (short >> np.uint64(32) << np.uint64(32)) | np.arange(len(short), dtype=np.uint64), 1, LENGTH - ANCHOR + 1
    while 2 * k <= width:
        least, k = np.minimum(least[:-k], least[k:]), 2 * k
    if k < width:
        least = np.minimum(least[:k - width], least[width - k:])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    start = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    n = np.diff(np.r_[start, len(anchor)])
    inside = (np.arange(len(anchor)) - np.repeat(start, n)).astype(np.uint64)
    own = np.add.reduceat(long * (np.uint64(2) * pair(inside, inside) + np.uint64(1)), start)
    return start, n, short[anchor[start]], pair(own, (anchor[start] - start).astype(np.uint64))


def as_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


class Rows:
    """Collects documents' arrays of places and gives them as frames of about ROWS rows.

    A frame per document would cost more than finding its places.
    """

    ROWS = 200_000

    def __init__(self, *columns: str):
        self.columns, self.docs, self.arrays, self.held = columns, [], [], 0

    def add(self, doc_id: int | None, text_hash: int, *arrays: np.ndarray) -> Iterator[pd.DataFrame]:
        self.docs.append((doc_id, text_hash))
        self.arrays.append(arrays)
        self.held += len(arrays[0])
        if self.held >= self.ROWS:
            yield from self.rest()

    def rest(self) -> Iterator[pd.DataFrame]:
        if self.docs:
            n = [len(x[0]) for x in self.arrays]
            ids, hashes = zip(*self.docs)
            yield pd.DataFrame({"doc_id": pd.array(pd.Series(ids, dtype="Int64").repeat(n)), "text_hash": np.repeat(hashes, n),
                                **{c: np.concatenate(x) for c, x in zip(self.columns, zip(*self.arrays))}})
        self.docs, self.arrays, self.held = [], [], 0


def list_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found = Rows("at", "n", "anchor", "name")
    for b in batches:
        for doc_id, text_hash, text in zip(b["doc_id"].astype("Int64").tolist(), b["text_hash"], b["text"]):
            data = as_bytes(text)
            if len(data) >= LENGTH:
                start, n, anchor, own = segments(data)
                yield from found.add(doc_id, text_hash, start, n, anchor.view(np.int64), own.view(np.int64))
    yield from found.rest()


def same_place(rows: pd.DataFrame, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the rows numbered `a` name the same document and place as those numbered `b`."""
    same = np.ones(len(a), bool)
    for c in ("at", "text_hash"):
        values = rows[c].to_numpy()
        same &= values[a] == values[b]
    none, ids = rows["doc_id"].isna().to_numpy(), rows["doc_id"].fillna(0).to_numpy()
    return same & (none[a] == none[b]) & (ids[a] == ids[b])


def sort_out_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From segments sorted by anchor, name and occurrence: repeats, and those that need a closer look.

    A partition may begin or end among the segments of an anchor. Its first and last ones are
    looked at more closely in any case, so that nothing depends on where partitions end. Equal
    rows of the documents list a segment several times; it is no repeat of itself.
    """
    held, looked = None, True
    for b in batches:
        rows = b if held is None else pd.concat([held, b], ignore_index=True)
        anchor, name = rows["anchor"].to_numpy(), rows["name"].to_numpy()
        first = np.r_[True, (anchor[1:] != anchor[:-1]) | (name[1:] != name[:-1])]
        at = np.flatnonzero(first)
        akin = anchor[at[1:]] == anchor[at[:-1]]
        look = np.r_[looked, akin] | np.r_[akin, False]
        held, looked = rows.iloc[at[-1:]], bool(look[-1])
        later = np.flatnonzero(~first)
        source = at[np.cumsum(first)[later] - 1]
        later = later[~same_place(rows, later, source)]
        out = pd.concat([rows.iloc[later].assign(repeat=True), rows.iloc[at[:-1][look[:-1]]].assign(repeat=False)])
        yield out[["doc_id", "text_hash", "at", "n", "repeat"]]
    if held is not None:
        yield held.assign(repeat=False)[["doc_id", "text_hash", "at", "n", "repeat"]]


def list_places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each place of the listed segments with its name of LENGTH bytes."""
    found = Rows("at", "name")
    for b in batches:
        for doc_id, text_hash, text, starts, counts in zip(b["doc_id"].astype("Int64").tolist(), b["text_hash"], b["text"], b["starts"], b["counts"]):
            at = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            yield from found.add(doc_id, text_hash, at, names(as_bytes(text))[1][at].view(np.int64))
    yield from found.rest()


def later_places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From places sorted by name and occurrence: all but the first of each name.

    The first row of a partition may be a repeat of the one before; it is given with n = 0 and
    its name, and so is the last one with n = -1, for `across_partitions`.
    """
    last = None
    for b in batches:
        name = b["name"].to_numpy()
        same = np.r_[last is not None and name[0] == last["name"].iloc[0], name[1:] == name[:-1]]
        if last is None:
            yield b.iloc[:1].assign(n=0)
        yield b[same].assign(n=1)
        last = b.iloc[-1:]
    if last is not None:
        yield last.assign(n=-1)


def across_partitions(later: DataFrame) -> DataFrame:
    """Repeats among the partitions' first places: a partition before ends with the same name."""
    key = ["doc_id", "text_hash", "at"]
    order = F.struct(*key)
    ends = later.where("n = -1").groupBy(F.col("name").alias("_name")).agg(F.min(order).alias("_first"))
    return (later.where("n = 0").join(ends, F.col("name") == F.col("_name"))
            .where(F.col("_first") < order).select(*key, F.lit(1).alias("n")))


def cut(data: np.ndarray, at: np.ndarray, n: np.ndarray) -> tuple[bytes, int, int]:
    """What is left without the strings at the given places, the bytes removed and their runs."""
    edge = np.zeros(len(data) + 1, np.int64)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + n + LENGTH - 1, -1)
    gone = np.cumsum(edge)[:-1] > 0
    return data[~gone].tobytes(), int(gone.sum()), int((np.diff(np.r_[False, gone].astype(np.int8)) == 1).sum())


def repeated_strings(docs: DataFrame) -> DataFrame:
    """One row (doc_id, text_hash, at, n) per run of n places where a string of LENGTH bytes begins that occurs before."""
    order = ["doc_id", "text_hash", "at"]
    texts = docs.select("doc_id", F.hash("text").alias("text_hash"), "text")
    found = materialize(texts.mapInPandas(list_segments, f"{PLACE}, anchor long, name long"), "segments")
    keys = ["anchor", "name", *order]
    sorted_out = materialize(found.repartitionByRange(*keys).sortWithinPartitions(*keys)
                             .mapInPandas(sort_out_segments, f"{PLACE}, repeat boolean"), "sorted-segments")
    discard(found)
    closer = (sorted_out.where("not repeat").groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
              .agg(F.collect_set(F.struct("at", "n")).alias("parts")))
    places = materialize(
        texts.dropDuplicates(["doc_id", "text_hash"])
        .join(closer, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")))
        .select("doc_id", "text_hash", "text", F.col("parts.at").alias("starts"), F.col("parts.n").alias("counts"))
        .mapInPandas(list_places, "doc_id long, text_hash int, at long, name long"), "places")
    keys = ["name", *order]
    later = materialize(places.repartitionByRange(*keys).sortWithinPartitions(*keys)
                        .mapInPandas(later_places, "doc_id long, text_hash int, at long, name long, n int"), "later-places")
    discard(places)
    return (sorted_out.where("repeat").select(*order, "n").unionByName(later.where("n = 1").select(*order, "n"))
            .unionByName(across_partitions(later)))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, n_bytes, n_removed, n_spans, kept (binary), kept_sha256.

    A byte goes if it lies in a string of LENGTH bytes that also begins before: in a document
    with a smaller id (null is least), or earlier in the same one. Rows of one id stand in the
    order of a hash of their texts; equal rows are one document, and are treated alike. A null
    text is empty. What is left of a text may end inside a character, so it is given as bytes.
    """
    gone = (repeated_strings(docs).groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
            .agg(F.collect_list(F.struct("at", "n")).alias("gone")))

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for doc_id, text, at, n in zip(b["doc_id"], b["text"], b["starts"], b["counts"]):
                data, none = as_bytes(text), np.zeros(0, np.int64)
                kept, removed, spans = cut(data, *((none, none) if at is None else (at, n)))
                rows.append((doc_id, len(data), removed, spans, kept, hashlib.sha256(kept).hexdigest()))
            out = pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])
            yield out.assign(doc_id=out["doc_id"].astype("Int64"))

    return (docs.select("doc_id", F.hash("text").alias("text_hash"), "text")
            .join(gone, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
            .select("doc_id", "text", F.col("gone.at").alias("starts"), F.col("gone.n").alias("counts"))
            .mapInPandas(apply, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"))
