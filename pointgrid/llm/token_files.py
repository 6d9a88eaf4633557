"""Writing a corpus as files of token ids, entropy-coded, and reading them back.

A token file set is a folder with two Parquet tables. `frequencies` (id, n) is the code table
that all blocks share. `blocks` has a row per block of about a million ids: its place (part,
block), n_tokens, the doc_ids and lengths of its documents, and the coded ids. Documents stand
in the order of their ids and never cross blocks, so blocks can be decoded in parallel.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import ChainMap
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pointgrid.llm.entropy_coding import Table, decode, encode
from pointgrid.session import discard, materialize

BLOCK_TOKENS = 1 << 20
#: Words whose ids a Python worker keeps; further new words are tokenized each time.
KEPT_WORDS = 400_000
#: Texts that are split into words at once, which bounds the memory for the words.
TEXTS_AT_ONCE = 500


class WordTokenizer:
    """Token ids of texts for a tokenizer that never joins characters across white space.

    Most words of a corpus come again and again, so their ids are kept.
    """

    current: tuple[str, WordTokenizer] | None = None

    def __init__(self, config: str):
        self.tokenizer = Tokenizer.from_str(config)
        self.known: dict[str, bytes] = {}

    @classmethod
    def of(cls, config: str) -> WordTokenizer:
        """The worker's tokenizer for `config`, kept from task to task."""
        # Spark keeps every core busy, so threads of the library would only wait for each other
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if cls.current is None or cls.current[0] != config:
            cls.current = (config, cls(config))
        return cls.current[1]

    def ids(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; none for null."""
        # str.split() also splits at the separators 1C to 1F, which tokenizers keep
        split = [[] if t is None else re.split("[ \\t\\n\\r]+", t) if re.search("[\\x1c-\\x1f]", t) else t.split() for t in texts]
        known = self.known
        if new := list(set().union(*split).difference(known)):
            found = dict(zip(new, self._each(new)))
            if len(known) < KEPT_WORDS:
                known.update(found)
            else:
                known = ChainMap(found, known)
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def _each(self, words: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]


def write_tokens(docs: DataFrame, path: str, config: str, end_id: int) -> None:
    """Write the ids of each whole text of `docs` (doc_id, text), with `end_id` after each, to `path`.

    config: a tokenizer's JSON text; its pre-tokenizer must split at white space. A null text has
    the end id alone. Rows of one id come in any order, those of a null id first.
    """
    spark = docs.sparkSession
    config_ = spark.sparkContext.broadcast(config)
    size = max(Tokenizer.from_str(config).get_vocab_size(), end_id + 1)
    narrow = "<u2" if size <= 1 << 16 else "<u4"

    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, end = WordTokenizer.of(config_.value), np.array([end_id], "<u4").tobytes()
        for b in batches:
            texts = b["text"].tolist()
            ids = [np.frombuffer(x + end, "<u4").astype(narrow).tobytes() for at in range(0, len(texts), TEXTS_AT_ONCE)
                   for x in tokenizer.ids(texts[at:at + TEXTS_AT_ONCE])]
            yield pd.DataFrame({"doc_id": b["doc_id"].astype("Int64"), "ids": ids})

    # tokenizing costs most, so it is done once, before the frequencies are known and the rows are sorted
    tokenized = materialize(docs.select("doc_id", "text").mapInPandas(tokenize, "doc_id long, ids binary"), "token-ids")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros(size, np.int64)
        for b in batches:
            n += np.bincount(np.frombuffer(b"".join(b["ids"]), narrow), minlength=size)
        at = np.flatnonzero(n)
        yield pd.DataFrame({"id": at, "n": n[at]})

    counts = tokenized.select("ids").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    counts.write.parquet(f"{path}/frequencies")
    table_ = spark.sparkContext.broadcast(read_table(spark, path))

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, block = TaskContext.get().partitionId(), 0
        doc_ids, texts, held = [], [], 0

        def packed() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(texts), narrow)
            lengths = [len(t) // ids.itemsize for t in texts]
            return pd.DataFrame({"part": [part], "block": [block], "n_tokens": [len(ids)], "doc_ids": [doc_ids],
                                 "lengths": [lengths], "ids": [encode(ids, table_.value)]})

        for b in batches:
            for doc_id, ids in zip(b["doc_id"], b["ids"]):
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                texts.append(ids)
                held += len(ids) // np.dtype(narrow).itemsize
                if held >= BLOCK_TOKENS:
                    yield packed()
                    doc_ids, texts, held, block = [], [], 0, block + 1
        if texts:
            yield packed()

    (tokenized.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInPandas(blocks, "part int, block int, n_tokens long, doc_ids array<long>, lengths array<long>, ids binary")
     .write.parquet(f"{path}/blocks"))
    discard(tokenized)


def read_table(spark: SparkSession, path: str) -> Table:
    """The shared code table: one number per token id, whatever the size of the corpus."""
    rows = spark.read.parquet(f"{path}/frequencies").collect()
    counts = np.zeros(max([r.id for r in rows], default=-1) + 1, np.int64)
    for r in rows:
        counts[r.id] = r.n
    return Table.of(counts)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per document: doc_id, start (ids before it), n_tokens, ids_crc32 and, if wanted, ids.

    ids_crc32 is that of the ids as little-endian unsigned 32-bit integers, which is also the
    form of the binary column ids.
    """
    table_ = spark.sparkContext.broadcast(read_table(spark, path))
    blocks = spark.read.parquet(f"{path}/blocks")
    before = lambda w: F.coalesce(F.sum("n_tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    parts = sizes.select("part", before(Window.orderBy("part")).alias("_part_start"))
    starts = (blocks.select("part", "block", "n_tokens")
              .withColumn("_start", before(Window.partitionBy("part").orderBy("block")))
              .join(F.broadcast(parts), "part").select("part", "block", (F.col("_part_start") + F.col("_start")).alias("start")))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for doc_ids, lengths, start, coded in zip(b["doc_ids"], b["lengths"], b["start"], b["ids"]):
                ids = decode(coded, table_.value).astype("<u4")
                ends = np.cumsum(lengths)
                parts = [ids[e - n:e].tobytes() for e, n in zip(ends, lengths)]
                out = {"doc_id": pd.array([None if pd.isna(x) else int(x) for x in doc_ids], "Int64"), "start": start + ends - lengths, "n_tokens": lengths,
                       "ids_crc32": [zlib.crc32(p) for p in parts]}
                yield pd.DataFrame(out | {"ids": parts} if with_ids else out)

    kind = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids
    return blocks.join(starts, ["part", "block"]).select("doc_ids", "lengths", "start", "ids").mapInPandas(documents, kind)
