"""Finding e-mail and IP addresses, card and phone numbers in texts.

Patterns with checks (part sizes, check digits, digit counts) find the plain forms. A character
tagger, trained on windows in which the patterns found something, adds numbers and addresses
of other forms, such as a phone number without its plus sign. As every kind has a digit or an
at sign, the tagger reads all stretches of text around these and nothing else. Long stretches
are read in overlapping windows, whose scores are averaged before one path is sought through
the whole stretch.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointgrid.llm.tagger import Tagger

KINDS = ["email", "ip", "card", "phone"]
# The lookbehind only saves time: a match can't begin inside a run of digits.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SEED = re.compile(r"[0-9@]+")
CONTEXT = 24
WINDOW = 64
#: Labelled windows that the tagger is trained on at most, chosen by a hash of their text.
TRAINING_WINDOWS = 4000

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def matches(text: str) -> Iterator[tuple[Span, bool]]:
    """Each pattern's matches from left to right, and whether they pass the kind's check."""
    end = at = 0
    while (at := text.find("@", max(at, end))) >= 0:
        start = at
        while start > end and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        if start < at and (m := DOMAIN.match(text, at)):
            end = m.end()
            yield ("email", start, end), True
        at += 1
    for m in IP.finditer(text):
        yield ("ip", *m.span()), all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))
    for m in CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if len(digits) >= 12:
            yield ("card", *m.span()), len(digits) <= 19 and passes_luhn(digits)
    for m in PHONE.finditer(text):
        yield ("phone", *m.span()), 9 <= sum(c.isdigit() for c in m[0]) <= 15


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def joined(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in in_order(spans))


# The character classes that the tagger tells apart; class 0 stands for what lies beyond a text.
SIGNS = "@.-+() \n\"'_%,:/#="
CLASSES = 5 + len(SIGNS)


def classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    out = np.full(len(codes), 4, np.int8)
    for k, (a, b) in enumerate(("09", "az", "AZ"), 1):
        out[(codes >= ord(a)) & (codes <= ord(b))] = k
    for k, c in enumerate(SIGNS, 5):
        out[codes == ord(c)] = k
    return out


def stretches(text: str) -> list[list[int]]:
    """The parts of a text within CONTEXT characters of a digit or an at sign."""
    out: list[list[int]] = []
    for m in SEED.finditer(text):
        a, b = max(0, m.start() - CONTEXT), min(len(text), m.end() + CONTEXT)
        if out and a <= out[-1][1]:
            out[-1][1] = b
        else:
            out.append([a, b])
    return out


def windows(length: int) -> list[int]:
    """Where windows of a stretch begin: each overlaps the next by half."""
    return list(range(0, max(1, length - WINDOW // 2), WINDOW // 2))


def training_windows(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Up to TRAINING_WINDOWS rows of character classes and of tags (0, or 1 + the kind's number).

    A window with a match that failed its check is left out, since its label isn't known.
    """
    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for text in b["text"]:
                parts = stretches(text)
                found = list(matches(text)) if parts else []
                for a, e in parts:
                    for at in windows(e - a):
                        start, end = a + at, min(e, a + at + WINDOW)
                        near = [x for x in found if x[0][1] < end and x[0][2] > start]
                        if not all(good for _, good in near):
                            continue
                        x, y = np.zeros(WINDOW, np.int8), np.zeros(WINDOW, np.int8)
                        x[:end - start] = classes(text[start:end])
                        for (kind, s, t), _ in near:
                            y[max(0, s - start):min(WINDOW, t - start)] = 1 + KINDS.index(kind)
                        rows.append((zlib.crc32(text[start:end].encode("utf-8", "replace")), x.tobytes(), y.tobytes()))
            yield pd.DataFrame(rows, columns=["draw", "x", "y"])

    found = (docs.where(F.col("text").rlike("[0-9@]")).select("text").mapInPandas(label, "draw long, x binary, y binary")
             .distinct().orderBy("draw", "x", "y").limit(TRAINING_WINDOWS).collect())
    stack = lambda name: np.array([np.frombuffer(r[name], np.int8) for r in found], np.int8).reshape(-1, WINDOW)
    return stack("x"), stack("y")


def train(docs: DataFrame) -> Tagger | None:
    """A tagger for the kinds; None if no window has a labelled span."""
    x, y = training_windows(docs)
    if not y.any():
        return None
    # phone numbers are also shown without their plus sign, so that the digits' layout counts
    bare = x.copy()
    bare[(x == 5 + SIGNS.index("+")) & (y == 1 + KINDS.index("phone"))] = 5 + SIGNS.index(" ")
    tags = y.copy()
    tags[bare != x] = 0
    tagger = Tagger(CLASSES, 1 + len(KINDS))
    tagger.train(np.concatenate([x, bare]), np.concatenate([y, tags]).astype(np.int64))
    return tagger


def plausible(kind: str, part: str) -> bool:
    digits = sum("0" <= c <= "9" for c in part)
    return {"email": "@" in part.strip("@"), "ip": part.count(".") == 3 and digits >= 4,
            "card": 12 <= digits <= 19, "phone": 9 <= digits <= 15}[kind]


def tagged(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """The spans that the tagger finds in each text: whole words of a length fit for their kind."""
    jobs = [(n, a, b) for n, t in enumerate(texts) for a, b in stretches(t)]
    out: list[list[Span]] = [[] for _ in texts]
    weight = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1))[:, None].astype(float)
    for n, a, b in jobs:
        codes, length = classes(texts[n][a:b]), b - a
        starts = windows(length)
        padded = np.zeros(starts[-1] + WINDOW, np.int8)
        padded[:length] = codes[:len(padded)]
        total, scores = np.zeros((len(padded), 1)), np.zeros((len(padded), 1 + len(KINDS)))
        for k in range(0, len(starts), 1024):
            some = starts[k:k + 1024]
            for s, e in zip(some, tagger.emissions(np.stack([padded[s:s + WINDOW] for s in some]))):
                scores[s:s + WINDOW] += weight * e
                total[s:s + WINDOW] += weight
        tags = tagger.best_path((scores / total)[:length])
        cuts = [0, *(np.flatnonzero(np.diff(tags)) + 1), length]
        for s, e in zip(cuts, cuts[1:]):
            if not tags[s]:
                continue
            kind, part = KINDS[tags[s] - 1], texts[n][a + s:a + e]
            start, end = a + s + len(part) - len(part.lstrip(" \n.,:;-")), a + e - (len(part) - len(part.rstrip(" \n.,:;-(")))
            whole = not (texts[n][start - 1:start].isalnum() or texts[n][end:end + 1].isalnum())
            if whole and plausible(kind, texts[n][start:end]):
                out[n].append((kind, start, end))
    return out


def find_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, a count per kind, base_spans and spans.

    The counts and base_spans are of the patterns' finds; spans also has the tagger's, where they
    overlap none of those. Both are kind:start:end (code points, end exclusive) by start, then
    kind, joined by commas. A null text is an empty one.
    """
    tagger_ = docs.sparkSession.sparkContext.broadcast(tagger)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            texts = [t or "" for t in b["text"]]
            base = [[s for s, good in matches(t) if good] if SEED.search(t) else [] for t in texts]
            more = tagged(texts, tagger_.value) if tagger_.value else [[] for _ in texts]
            every = [x + [s for s in y if all(s[2] <= a or s[1] >= e for _, a, e in x)] for x, y in zip(base, more)]
            counts = {f"n_{k}": [sum(s[0] == k for s in x) for x in base] for k in KINDS}
            yield pd.DataFrame({"doc_id": b["doc_id"].astype("Int64"), **counts,
                                "base_spans": map(joined, base), "spans": map(joined, every)})

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select("doc_id", "text").mapInPandas(find, f"doc_id long, {counts}, base_spans string, spans string")
