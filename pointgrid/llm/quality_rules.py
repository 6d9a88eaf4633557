"""Quality rules whose cutoffs keep the rejection of good documents under a set risk.

Each rule scores a document (symbols per word, repeated lines, repeated phrases, word length)
and rejects it from some score on. The cutoffs are learnt from labelled documents, for each
rule in each stratum. Going from the highest score down, a cutoff is admitted while the good
documents that it rejects are so few that a true rate over the risk would give as few only
with a probability under the error level (the exact binomial bound). A fixed order of tests
needs no correction for the number of cutoffs; the error level is divided by the number of
rules and strata, all strata pooled being one more (Bonferroni). Of the admitted cutoffs, the one
is taken that rejects the most low-quality documents less good ones.

A stratum with so few good labels that it could admit no cutoff takes those of the pool. Their
bound covers the good documents of all strata together, in the shares that the labels have, and
not those of the one stratum; so its own labels, if it has any, must not show a loss over the
risk. With t tests, fewer than log(error / t) / log(1 - risk) good labels are too few: 596 for
four rules, four strata, a risk of 0.01 and an error of 0.05. If the pool has fewer, no document
is rejected but by the base rules.

Everything runs in column expressions; no document leaves its partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointgrid.llm.rows import bind, packed, unpacked, words
from pointgrid.session import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "[#*$%&|<>]"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def repeated_words(w: Column) -> Column:
    """How many of the words stand in a 3-word window that occurs twice or more in the text."""
    windows = F.transform(F.sequence(F.lit(1), F.size(w) - 2),
                          lambda i: F.xxhash64(F.get(w, i - 1), F.get(w, i), F.get(w, i + 1)))

    def starts(s: Column) -> Column:
        same = lambda i, j: F.coalesce(F.get(s, i)["hash"] == F.get(s, j)["hash"], F.lit(False))
        found = F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda i: same(i, i - 1) | same(i, i + 1))
        return F.sort_array(F.transform(found, lambda i: F.get(s, i)["at"]))

    def covered(at: Column) -> Column:
        zero = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(at, zero, lambda acc, x: F.struct(
            x.alias("last"), (acc["n"] + F.least(F.lit(3), x - acc["last"])).alias("n")), lambda acc: acc["n"])

    def repeated(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("at")))
        # most texts repeat no window, and need no sorting to tell
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered(bind(F.sort_array(placed), starts))).otherwise(0)

    return F.when(F.size(w) >= 4, bind(windows, repeated)).otherwise(0)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with the long columns of MEASURES for each whole text; a null text counts as empty.

    word_chars: code points in words. n_lines: lines with a word. n_dup_lines: those equal to an
    earlier one. n_repeat_words: words in repeated 3-word windows, the first ones included.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    by_word = bind(words(t), lambda w: F.struct(
        F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
        repeated_words(w).alias("n_repeat_words")))
    by_line = bind(F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), lambda x: F.struct(
        F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    found = docs.withColumns({"_words": by_word, "_lines": by_line, "_symbols": F.regexp_count(t, F.lit(SYMBOLS))})
    values = {"n_words": "_words.n_words", "word_chars": "_words.word_chars", "n_symbols": "_symbols",
              "n_lines": "_lines.n_lines", "n_dup_lines": "_lines.n_dup_lines", "n_repeat_words": "_words.n_repeat_words"}
    return (found.withColumns({k: F.col(v).cast("long") for k, v in values.items()})
            .drop("_words", "_lines", "_symbols"))


def rule_scores() -> dict[str, Column]:
    """Each rule's score in whole steps, from the columns of MEASURES; a higher score is worse."""
    share = lambda part, whole, steps: F.floor(
        F.when(F.col(whole) > 0, F.col(part) * steps / F.col(whole)).otherwise(0)).cast("long")
    return {
        "symbols": share("n_symbols", "n_words", 100),
        "repeated_lines": share("n_dup_lines", "n_lines", 100),
        "repeated_phrases": share("n_repeat_words", "n_words", 100),
        "long_words": share("word_chars", "n_words", 10),
    }


def allowed_rejections(n: Column, risk: float, level: Column) -> Column:
    """The most rejections among `n` good documents that still show a rate under `risk`.

    That is the largest k with P(X <= k) <= level for X binomial with n trials and probability
    `risk`; -1 if there is none. The terms are carried as logarithms.
    """
    first = n * F.log1p(F.lit(-risk))
    odds = F.log(F.lit(risk / (1 - risk)))
    zero = F.struct(first.alias("term"), F.lit(0.0).alias("sum"), F.lit(-1).cast("long").alias("k"))

    def step(acc: Column, i: Column) -> Column:
        total = acc["sum"] + F.exp(acc["term"])
        return F.struct((acc["term"] + F.log((n - i) / (i + 1)) + odds).alias("term"), total.alias("sum"),
                        F.when(total <= level, i).otherwise(acc["k"]).alias("k"))

    # the median lies near n x risk, so no level under a half is reached beyond it
    return F.aggregate(F.sequence(F.lit(0).cast("long"), F.floor(n * risk).cast("long")), zero, step, lambda acc: acc["k"])


def best_cutoffs(counts: DataFrame, allowed: Callable[[Column], Column]) -> DataFrame:
    """The best admitted cutoff (stratum, rule, cutoff) of each rule in each stratum that has one.

    counts: good and low-quality labels per stratum, rule and score. allowed: how many rejections
    a number of good documents admits.
    """
    down = Window.partitionBy("stratum", "rule").orderBy(F.col("score").desc())
    gain = F.col("low_out") - F.col("good_out")
    n = counts.groupBy(F.col("stratum").alias("_stratum"), F.col("rule").alias("_rule")).agg(F.sum("good").alias("n"))
    return (counts.withColumns({"good_out": F.sum("good").over(down), "low_out": F.sum("low").over(down)})
            .join(n.withColumn("allowed", allowed(F.col("n"))),
                  F.col("stratum").eqNullSafe(F.col("_stratum")) & (F.col("rule") == F.col("_rule")))
            .where(F.col("good_out") <= F.col("allowed")).where(gain > 0)
            .groupBy("stratum", "rule").agg(F.max_by("score", F.struct(gain, "score")).alias("cutoff")))


def learn_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.01,
                  error: float = 0.05) -> DataFrame:
    """One row (stratum, cutoffs) per stratum: a map from each rule to the score it rejects from.

    measured: doc_id, the stratum and MEASURES. labels: doc_id and quality (1 good, 0 low); rows
    with a null quality are ignored. risk: the share of good documents that one rule may reject.
    error: the probability that any rule in any stratum, or in the pool, exceeds it. A rule without
    an admitted cutoff, or with one that rejects no more low-quality than good documents, isn't in
    the map. Strata with too few labels, or none, have the pool's cutoffs.
    """
    rules = rule_scores()
    scored = (measured.withColumnRenamed(stratum, "_stratum")
              .join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
              .select(F.col("_stratum").alias("stratum"), (F.col("quality") > 0).alias("good"),
                      F.explode(F.create_map(*[x for k, v in rules.items() for x in (F.lit(k), v)])).alias("rule", "score")))
    counts = scored.groupBy("stratum", "rule", "score").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("low"))
    counts = materialize(counts, "label-counts")  # strata x rules x scores, however many labels
    tests = max(1, counts.select("stratum", "rule").distinct().count() + len(rules))
    allowed = lambda n: allowed_rejections(n, risk, F.lit(error / tests))
    own = best_cutoffs(counts, allowed)
    pool = best_cutoffs(counts.groupBy("rule", "score").agg(F.sum("good").alias("good"), F.sum("low").alias("low"))
                        .withColumn("stratum", F.lit(0)), allowed).select("rule", "cutoff")
    c = counts.select(F.col("stratum").alias("_stratum"), F.col("rule").alias("_rule"), "score", "good")
    lost = F.when(F.col("score") >= F.col("cutoff"), F.col("good")).otherwise(0)
    lent = (measured.select(F.col(stratum).alias("stratum")).distinct().crossJoin(F.broadcast(pool))
            .join(c, F.col("stratum").eqNullSafe(F.col("_stratum")) & (F.col("rule") == F.col("_rule")), "left")
            .groupBy("stratum", "rule", "cutoff")
            .agg(F.coalesce(F.sum("good"), F.lit(0)).alias("n"), F.coalesce(F.sum(lost), F.lit(0)).alias("lost"))
            .where(allowed(F.col("n")) < 0).where(F.col("lost") <= risk * F.col("n")))
    return materialize(own.unionByName(lent.select("stratum", "rule", "cutoff")).groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")), "cutoffs")


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """`measured` with base_failed, rejected_by (names of the rules that reject it) and kept.

    base_failed: under 50 words, or over half of the words in repeated 3-word windows; the rule
    is named base. A document that no rule rejects is kept. Null is a stratum of its own.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    by = F.array_compact(F.array(F.when(F.col("base_failed"), F.lit("base")), *[
        F.when(score >= F.try_element_at("_cutoffs", F.lit(rule)), F.lit(rule)) for rule, score in rule_scores().items()]))
    c = cutoffs.select(F.col("stratum").alias("_stratum"), F.col("cutoffs").alias("_cutoffs"))
    return (measured.join(c, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
            .withColumn("base_failed", failed).withColumn("rejected_by", by)
            .withColumn("kept", F.size("rejected_by") == 0)
            .drop("_stratum", "_cutoffs"))


def keep_good(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The rows of `docs` that the rules keep, columns as given; cutoffs are learnt from `docs` itself."""
    # the labelled documents are found by their measures, so that no text is shuffled
    measured = materialize(measure(docs.select("doc_id", stratum, "text")).drop("text"), "measures")
    rows = measure(packed(docs, stratum, "text"))
    return unpacked(judge(rows, learn_cutoffs(measured, labels, stratum), stratum).where("kept"))
