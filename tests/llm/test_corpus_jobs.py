"""The corpus jobs against plain Python on small rows, with nulls, repeats, clashing columns and empty tables."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

import corpus_pipeline
from pointgrid.llm import (components, decontamination, entropy_coding, line_dedup, mixing, personal_data, quality_rules,
                           repeated_spans, sharding, simhash, tagger, token_counts, token_files)
from pointgrid.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, shard int, copies string, leaks int, _row int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "the cat sat on a mat and saw two birds fly over old trees while rain fell on grey stone roofs in town".split()


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(PROSE) + r.choice(["", "s", "ly", "er", "."]) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Ids and texts with copies, a near copy, nulls, empty, blank and one long text, and a repeated row."""
    long = prose(1, 9000)
    rows = [(1, prose(2, 80)), (2, prose(2, 80)), (3, prose(3, 400)), (4, prose(3, 400) + " end"), (5, None), (6, ""), (7, " \n\t "),
            (8, long), (9, "Ab\x0bcd\x1cé 😀"), (10, "a b a b a b"), (None, prose(4, 60)), (None, None), (11, prose(5, 70)), (11, prose(5, 70))]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if k % 3 else None, ["x", "y", None][k % 3], 0, 7, 7, "c", 7, 7) for k, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1), (3, 0), (5, None), (99, 1)], "doc_id long, quality int")


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, prose(3, 400)[50:300]), (2, None), (3, ""), (4, "short"), (None, prose(77, 40))], "item_id long, text string")


def test_source_targets_reshare_the_excess(spark):
    rows = [("a", 10), ("a", 20), ("b", 1), ("c", 500), (None, 69), ("z", 0)]
    df = spark.createDataFrame(rows, "source string, size long")
    weights = mixing.cycled_weights(df, [5.0, 2.0, 1.0])
    assert {r.source: r.weight for r in weights.collect()} == {"a": 5, "b": 2, "c": 1, "z": 5, None: 2}
    got = {r.source: r.target for r in mixing.source_targets(df, F.col("size"), weights).collect()}
    # a stops at 90, b at 3 and the empty source at 0; c and null share the other 507 as 1 to 2, but null stops at 207
    assert got == pytest.approx({"a": 90, "b": 3, "c": 300, "z": 0, None: 207})


def test_copies_follow_the_rate(spark):
    df = spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"))
    targets = spark.createDataFrame([("s", 100, 230.0)], "source string, source_size long, target double")
    taken = mixing.with_copies(df, targets).groupBy("copies").count().collect()
    assert {r["copies"] for r in taken} == {2, 3}
    assert sum(r["copies"] * r["count"] for r in taken) / 20000 == pytest.approx(2.3, abs=0.02)


def measures(text: str | None) -> tuple:
    w = WORD.findall(text or "")
    runs = list(zip(w, w[1:], w[2:]))
    n = collections.Counter(runs)
    covered = {i + k for i, x in enumerate(runs) if n[x] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines), len(lines) - len(set(lines)), len(covered)


def test_measures(spark):
    odd = [None, "", " \n", "a b a b a b", "x y z\nx y z \nx y z", "ab c d abc d", "\x0b# q\x1c| q", prose(1, 300) * 2]
    df = spark.createDataFrame([(t,) for t in odd], "text string")
    for r in quality_rules.measure(df).select("text", *quality_rules.MEASURES).collect():
        assert tuple(r)[1:] == measures(r.text)


def test_allowed_rejections_are_the_exact_binomial_bound(spark):
    from math import comb
    df = spark.createDataFrame([(n,) for n in (1, 50, 600, 5000)], "n long")
    for r in df.select("n", quality_rules.allowed_rejections(F.col("n"), 0.01, F.lit(0.01)).alias("k")).collect():
        below = lambda k: sum(comb(r.n, i) * 0.01 ** i * 0.99 ** (r.n - i) for i in range(k + 1)) if r.n < 1000 else None
        if r.n < 1000:
            assert r.k < 0 or below(r.k) <= 0.01
            assert below(r.k + 1) > 0.01
        else:
            assert 30 < r.k < 36


def test_rules_reject_junk_and_keep_good(spark):
    good = [(i, "en", prose(i, 60)) for i in range(3000)]
    bad = [(i, "en", prose(i, 60).replace(" ", " $$ ")) for i in range(3000, 3300)]
    df = spark.createDataFrame(good + bad, "doc_id long, lang string, text string")
    marks = df.select("doc_id", (F.col("doc_id") < 3000).cast("int").alias("quality"))
    kept = {r.doc_id for r in quality_rules.keep_good(df, marks).collect()}
    assert not kept & set(range(3000, 3300))
    assert len(kept) >= 0.97 * 3000


def test_strata_with_few_labels_take_the_cutoffs_of_all(spark):
    # texts and languages are made up for the test; in the last one, symbols are a part of good texts
    junk = lambda i: prose(i, 60).replace(" ", " $")
    rows = [(i, "en", junk(i) if i < 200 else prose(i, 60), int(i >= 200)) for i in range(2700)]
    rows += [(i, "rare", junk(i) if i < 3010 else prose(i, 60), int(i >= 3010)) for i in range(3000, 3040)]
    rows += [(i, None, junk(i) if i < 4010 else prose(i, 60), None) for i in range(4000, 4020)]
    rows += [(i, "code", junk(i), 1) for i in range(5000, 5005)]
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string, quality int")
    kept = {r.doc_id for r in quality_rules.keep_good(df.drop("quality"), df.select("doc_id", "quality")).collect()}
    assert not kept & {*range(200), *range(3000, 3010), *range(4000, 4010)}
    assert {*range(5000, 5005)} <= kept
    assert len(kept & {*range(3010, 3040), *range(4010, 4020)}) >= 38


def test_shards_are_a_permutation(spark, docs, texts):
    for n in (1, 2, 5, 64, 1000):
        assert sorted(sharding.permute(np.arange(n), n, 3)) == list(range(n))
    rows = sharding.shard_rows(docs, 4).collect()
    assert len(rows) == len(texts)
    by = collections.defaultdict(list)
    for r in rows:
        by[r.shard].append(r.slot)
    assert max(map(len, by.values())) - min(map(len, by.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in by.values())
    place = lambda found: sorted((str(r.doc_id), str(r.text), r.shard, r.slot) for r in found)
    assert place(rows) == place(sharding.shard_rows(docs.repartition(5), 4).collect())


def test_pieces_match_the_unigram_tokenizer():
    r = random.Random(4)
    for _ in range(30):
        vocabulary = {("▁" if r.random() < .3 else "") + "".join(r.choice("ab") for _ in range(r.randint(1, 4))): float(-r.randint(1, 4)) for _ in range(12)}
        exact = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary.items()], unk_id=0, byte_fallback=False))
        ours = token_counts.PieceCounter(vocabulary)
        for _ in range(100):
            word = "".join(r.choice("abc") for _ in range(r.randint(1, 12)))
            assert ours.word(word) == len(exact.encode("▁" + word, add_special_tokens=False).ids)


def test_coded_blocks_round_trip():
    r = np.random.default_rng(0)
    for n in (0, 1, 300, 5000, 700_000):
        ids = np.minimum(r.zipf(1.2, n), 49_000).astype(np.uint32)
        table = entropy_coding.Table.of(np.bincount(ids, minlength=5))
        block = entropy_coding.encode(ids, table)
        assert (entropy_coding.decode(block, table) == ids).all()
    assert (entropy_coding.decode_part(block, table, 1) == ids[256 * 2048:][:256 * 2048]).all()
    with pytest.raises(ValueError):
        entropy_coding.decode(block[:-4] + b"\1\2\3\4", table)


def test_words_are_tokenized_as_in_their_text(monkeypatch):
    monkeypatch.setattr(token_files, "KEPT_WORDS", 20)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as f:
        config = f.read()
    exact, ours, r = Tokenizer.from_str(config), token_files.WordTokenizer(config), random.Random(2)
    signs = " \t\n\x0b\x0c\x1c\x1f\x85\xa0\u3000\u0301aéÅΣςAb'sdt1٣.,<>İß😀中"
    for _ in range(300):
        texts = ["".join(r.choice(signs) for _ in range(r.randint(0, 14))) + r.choice(["", "<|endoftext|>"]) for _ in range(10)]
        assert [np.frombuffer(x, "<u4").tolist() for x in ours.ids(texts)] == [exact.encode(t, add_special_tokens=False).ids for t in texts]


def test_token_files_round_trip(spark, docs, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as f:
        config = f.read()
    path = scratch_path(spark, "test-tokens")
    token_files.write_tokens(docs, path, config, 2)
    rows = sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((i for i, _ in texts), key=lambda i: (i is not None, i))
    tokenizer, at = Tokenizer.from_str(config), 0
    want = collections.Counter((i, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids) + (2,)) for i, t in texts)
    for r in rows:
        want[r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())] -= 1
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(r.ids) // 4, zlib.crc32(r.ids))
        at += r.n_tokens
    assert not any(want.values())


def test_edit_distance_and_leaks():
    r = random.Random(1)
    for _ in range(500):
        p, t = ("".join(r.choice("abc") for _ in range(r.randint(1, n))) for n in (80, 50))
        row = [0] * (len(t) + 1)
        for i, c in enumerate(p, 1):
            last, row = row, [i]
            for j, x in enumerate(t, 1):
                row.append(min(last[j - 1] + (c != x), last[j] + 1, row[-1] + 1))
        assert decontamination.least_distance(p, t) == min(row)
    item = decontamination.normalise(prose(9, 60))
    budget = len(item) // 25
    found = lambda changes: decontamination.leaked_items(
        "x" + "".join("#" if k % (len(item) // changes) == 5 and k // (len(item) // changes) < changes else c for k, c in enumerate(item)) + " y", ((1, item),), 25)
    assert found(budget) == [(1, budget)]
    assert found(budget + 1) == []


def test_short_benchmark_items_are_found_as_whole_words(spark):
    docs = spark.createDataFrame([(1, "So: what is  the Capital of Peru?"), (2, "what is the capital of Perugia"), (3, "what is the capitol of peru"),
                                  (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, "What is the capital of Peru"), (8, " "), (9, None)], "item_id long, text string")
    assert [tuple(r) for r in decontamination.leaked(docs, items).collect()] == [(1, 7, 0)]
    assert {r.doc_id for r in decontamination.without_leaks(docs, items).collect()} == {2, 3, 4}


def test_equal_benchmark_items_are_all_reported(spark):
    item = prose(9, 30)
    docs = spark.createDataFrame([(1, f"a {item} b"), (2, "other")], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, item.upper()), (None, item), (9, prose(8, 30))], "item_id long, text string")
    found = [tuple(r) for r in decontamination.leaked(docs, items).collect()]
    assert sorted(found, key=str) == [(1, 7, 0), (1, 8, 0), (1, None, 0)]


def test_shared_lines(spark):
    a, b = "This line is long enough to count", "this LINE is also long enough, yes"
    rows = [(1, f"{a}\nx\n{b}"), (2, f" {a.upper()}\t\nshort\nshort"), (3, f"{a}\n{b}\n{a}"), (4, None), (None, a), (5, ""), (6, f"{b}\n{b}")]
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_shared_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ("x", 3, 2), 2: ("short\nshort", 3, 1), 3: (f"{a}\n{a}", 3, 1), 4: ("", 1, 0), None: ("", 1, 1), 5: ("", 1, 0), 6: (f"{b}\n{b}", 2, 0)}


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 200), (200, 100), (7, 7), (None, 3), (300, 200)]
    got = {r.node: r.root for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 200: 100, 300: 100}


def test_subtries_link_all_near_fingerprints():
    r = np.random.default_rng(1)
    flip = lambda x: x ^ (np.uint64(1) << r.integers(0, 64, len(x), dtype=np.uint64))
    base = r.integers(0, 2 ** 64, 200, dtype=np.uint64)
    values = np.unique(np.concatenate([base, *(flip(flip(base)) for _ in range(4))]))
    want = simhash.Forest(len(values))
    a, b = np.triu_indices(len(values), 1)
    near = np.bitwise_count(values[a] ^ values[b]) <= 2
    want.join(a[near], b[near])
    assert (simhash.join_subtries(values, 0, 63, 0, 2) == want.root).all()


def test_near_duplicates(spark, docs, texts):
    def fingerprint(text):
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(w[i:i + 3]) for i in range(len(w) - 2)] if len(w) > 2 else [" ".join(w)] * bool(w)
        h = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
        return sum((2 * sum(x >> k & 1 for x in h) > len(h)) << k for k in range(64))

    got = simhash.near_duplicates(docs).collect()
    assert collections.Counter((r.doc_id, r.fingerprint % 2 ** 64) for r in got) == collections.Counter((i, fingerprint(t)) for i, t in texts)
    least = {r.doc_id: r.component_id for r in got if r.doc_id}
    assert (least[2], least[6], least[7], least[8]) == (1, 5, 5, 8)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({r.component_id for r in got})


def test_repeated_passages(spark):
    r = random.Random(1)
    parts = ["".join(r.choice("ab") for _ in range(r.randint(60, 160))) for _ in range(12)]
    rows = [(i, "".join(r.choice(parts)[r.choice((0, 0, 5)):] for _ in range(r.randint(0, 9)))) for i in range(200)]
    rows += [(900, "x" * 1000), (901, "x" * 99), (902, "xy" * 80), (903, None), (904, "é" * 70)]
    seen, want = set(), {}
    for i, t in rows:
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            gone[k:k + 100] |= data[k:k + 100] in seen
            seen.add(data[k:k + 100])
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        want[i] = (len(data), gone.sum(), (np.diff(np.r_[0, gone.astype(int)]) == 1).sum(), hashlib.sha256(kept).hexdigest())
    got = repeated_spans.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(7))
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got.collect()} == want


def test_repeated_rows_keep_their_text(spark):
    a, b = prose(1, 90), prose(2, 90)
    rows = [(1, a), (1, a), (1, a), (2, b), (3, a), (3, a), (None, prose(3, 90)), (None, prose(3, 90)), (None, prose(4, 90))]
    got = repeated_spans.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    want = [(i, b"" if i == 3 else t.encode()) for i, t in rows]
    assert sorted((str(r.doc_id), bytes(r.kept)) for r in got.collect()) == sorted((str(i), t) for i, t in want)


def test_tagger_gradient():
    r = np.random.default_rng(3)
    model, x, y = tagger.Tagger(6, 3, 4), r.integers(0, 6, (3, 7)), r.integers(0, 3, (3, 7))
    slopes = model.gradient(x, y)[1]
    for name, w in model.weights.items():
        at = tuple(r.integers(0, s) for s in w.shape)
        here, loss = w[at], []
        for w[at] in (here + 1e-5, here - 1e-5):
            loss.append(model.gradient(x, y)[0])
        w[at] = here
        assert slopes[name][at] == pytest.approx((loss[0] - loss[1]) / 2e-5, abs=1e-6)


def test_personal_data(spark):
    # all addresses and numbers are made up for the test
    r = random.Random(2)
    digits = lambda n: "".join(r.choice("0123456789") for _ in range(n))

    def card() -> str:
        start = digits(15)
        return next(start + c for c in "0123456789" if personal_data.passes_luhn(start + c))

    make = [lambda: f"ab.{digits(2)}@mail.example.com", lambda: ".".join(str(r.randint(1, 255)) for _ in range(4)), card, lambda: f"+1 ({digits(3)}) 555-{digits(4)}"]
    rows = [(i, f"{prose(i, 12)} {make[i % 4]()} {prose(i + 1, 12)}") for i in range(600)]
    clean = [(i, f"{prose(i, 12)} version {i % 9}.0 of 2024 {prose(i + 1, 12)}") for i in range(600, 800)]
    model = personal_data.train(spark.createDataFrame(rows + clean, "doc_id long, text string"))
    held_out = [(1, "call 555 now"), (2, None), (3, "sat on +1 (555) 555-0199 the mat"), (4, prose(5, 20) + " 4000000000000001 " + prose(6, 20)), (5, "a 1.2.3.999 b")]
    got = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(held_out, "doc_id long, text string"), model).collect()}
    assert (got[1].spans, got[2].spans, got[3].base_spans, got[5].base_spans) == ("", "", "phone:7:24", "")
    start = held_out[3][1].index("4000")
    assert got[4].base_spans == "" and got[4].spans == f"card:{start}:{start + 16}"  # the last digit is wrong, the form is a card's


@pytest.mark.parametrize("name", [n for n, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_and_empty_tables(spark, tmp_path, docs, empty, labels, benchmark, name):
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    stage = dict(corpus_pipeline.STAGES)[name]
    got = stage(spark, docs, str(tmp_path))
    if name != "sharding":
        assert got.columns == docs.columns
    assert 0 < got.count() <= 3 * docs.count()
    assert stage(spark, empty, str(tmp_path)).count() == 0


def test_jobs_take_empty_tables(spark, empty):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as f:
        path = scratch_path(spark, "test-tokens")
        token_files.write_tokens(empty, path, f.read(), 2)
    assert token_files.read_tokens(spark, path).count() == 0
    assert line_dedup.drop_shared_lines(empty).count() == 0
    assert repeated_spans.remove_repeats(empty).count() == 0
    assert personal_data.find_personal_data(empty, personal_data.train(empty)).count() == 0
