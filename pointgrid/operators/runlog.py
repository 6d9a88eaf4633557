"""The product run log: resume decisions, current state, failures and durations.

The log has one row per output file or failed run, out of order, with repeated runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointgrid.sources import catalog as cat

RESUME_PRODUCT = "chm"


def run_kind() -> F.Column:
    """'metrics' for metric outputs and failed metric runs, else 'products'."""
    p = F.col("product")
    return F.when((p == "metrics") | p.startswith("z"), F.lit("metrics")).otherwise(F.lit("products"))


def prevailing_params(product_runs: DataFrame, product: str = RESUME_PRODUCT) -> str | None:
    """The parameter hash most successful runs of `product` used (smallest on ties).

    A single value is brought to the driver; the counting itself is a grouped aggregate.
    """
    row = (product_runs.filter((F.col("product") == product) & F.col("ok"))
           .groupBy("params_hash").agg(F.count("*").alias("n"))
           .orderBy(F.desc("n"), F.asc("params_hash")).select("params_hash").first())
    return row[0] if row else None


def finished_tiles(product_runs: DataFrame, params_hash: str, product: str = RESUME_PRODUCT) -> DataFrame:
    """Tiles whose resume product was made successfully with these parameters."""
    return (product_runs
            .filter((F.col("product") == product) & F.col("ok") & (F.col("params_hash") == params_hash))
            .select(F.col("tile_path").alias("tile_id")).distinct())


def pending_tiles(tile_files: DataFrame, product_runs: DataFrame, params_hash: str) -> DataFrame:
    """Catalogued tiles not yet finished with these parameters."""
    return (cat.catalog_files(tile_files).select("tile_id")
            .join(finished_tiles(product_runs, params_hash), "tile_id", "left_anti"))


def latest_run_state(product_runs: DataFrame) -> DataFrame:
    """Per tile, parameter set and kind: the state of the latest run start.

    First each (key, start time) is reduced to its verdict, then the latest start per key
    wins, so neither step holds more than one key's runs.
    """
    keys = ["tile_path", "params_hash", "kind"]
    per_start = (product_runs.withColumn("kind", run_kind())
                 .groupBy(*keys, "started_at")
                 .agg(F.bool_and("ok").alias("ok"),
                      F.count_if("ok").alias("n_outputs"),
                      F.min(F.when(~F.col("ok"), F.col("error"))).alias("error")))
    latest = per_start.groupBy(*keys).agg(
        F.max_by(F.struct("started_at", "ok", "n_outputs", "error"), "started_at").alias("_s"))
    return latest.select(*keys, F.col("_s.started_at").alias("last_started"), F.col("_s.ok").alias("ok"),
                         F.col("_s.n_outputs").alias("n_outputs"), F.col("_s.error").alias("error"))


def merge_run_state(state: DataFrame, update: DataFrame) -> DataFrame:
    """Upsert: the newer of the stored and the updated state wins per key (update on ties)."""
    keys = ["tile_path", "params_hash", "kind"]
    both = (state.withColumn("_src", F.lit(0)).unionByName(update.withColumn("_src", F.lit(1))))
    best = both.groupBy(*keys).agg(F.max_by(F.struct("last_started", "ok", "n_outputs", "error"),
                                            F.struct("last_started", "_src")).alias("_s"))
    return best.select(*keys, "_s.last_started", "_s.ok", "_s.n_outputs", "_s.error")


def run_errors_summary(product_runs: DataFrame) -> DataFrame:
    """Failed runs grouped by the normalised error text (digits folded to '#')."""
    kind = F.regexp_replace(F.lower(F.trim(F.col("error"))), r"[0-9]+", "#")
    return (product_runs.filter(~F.col("ok"))
            .groupBy(kind.alias("error_kind"))
            .agg(F.count("*").alias("n_runs"),
                 F.count_distinct("tile_path").alias("n_tiles"),
                 F.min("started_at").alias("first_seen"),
                 F.max("started_at").alias("last_seen")))


def run_durations(product_runs: DataFrame, sketch_accuracy: int = 10000) -> DataFrame:
    """Seconds per successful output, summarised per product with the exact median.

    See `exact_median` for how the median avoids gathering a product's rows in one task.
    """
    secs = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1e6)
    runs = (product_runs.filter(F.col("ok") & F.col("finished_at").isNotNull())
            .select("product", secs.alias("seconds")))
    stats = runs.groupBy("product").agg(F.count("*").alias("n"), F.avg("seconds").alias("mean_s"),
                                        F.max("seconds").alias("max_s"))
    med = exact_median(runs, "product", "seconds", sketch_accuracy)
    return stats.join(med, "product").select("product", "n", "mean_s", "max_s", F.col("median").alias("median_s"))


def exact_median(df: DataFrame, key: str, value: str, accuracy: int = 10000) -> DataFrame:
    """Exact median per `key` (linear interpolation at rank (n - 1) / 2), without sorting
    or holding a whole group in one task.

    1. A mergeable quantile sketch gives, per key, values `lo` and `hi` whose ranks lie a
       few sketch errors (n / accuracy) below and above the middle.
    2. Rows below `lo` are only counted; rows in [lo, hi] (about 6 n / accuracy of them)
       are counted per distinct value and ranked with a running sum.
    3. The two middle ranks are read from that running sum.

    When a bracket does not hold both middle ranks (the sketch bound makes this not
    happen, but the result must stay exact), that key falls back to the exact percentile
    aggregate.
    """
    eps = 3.0 / accuracy
    v = F.col(value)
    sketch = df.groupBy(key).agg(
        F.count("*").alias("_n"),
        F.percentile_approx(v, F.array(F.lit(max(0.0, 0.5 - eps)), F.lit(min(1.0, 0.5 + eps))), accuracy)
        .alias("_br"))
    bounds = sketch.select(key, "_n", F.col("_br")[0].alias("_lo"), F.col("_br")[1].alias("_hi"))
    # One row per key: small, and joined by adaptive execution as measured.
    j = df.select(key, value).join(bounds, key)
    below = j.filter(v < F.col("_lo")).groupBy(key).agg(F.count("*").alias("_below"))
    inside = (j.filter((v >= F.col("_lo")) & (v <= F.col("_hi")))
              .groupBy(key, value).agg(F.count("*").alias("_c")))
    # Each key's window holds only its bracket values.
    upto = F.sum("_c").over(Window.partitionBy(key).orderBy(value)
                            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = (inside.join(bounds.select(key, "_n"), key)
              .join(below, key, "left")
              .withColumn("_cum", F.coalesce(F.col("_below"), F.lit(0)) + upto))
    k0 = F.floor((F.col("_n") - 1) / F.lit(2))
    k1 = F.ceil((F.col("_n") - 1) / F.lit(2))
    mid = ranked.groupBy(key).agg(
        F.first("_n").alias("_n"),
        F.min(F.coalesce(F.col("_below"), F.lit(0))).alias("_below"),
        F.max("_cum").alias("_top"),
        F.min(F.when(F.col("_cum") > k0, v)).alias("_v0"),
        F.min(F.when(F.col("_cum") > k1, v)).alias("_v1"))
    frac = (F.col("_n") - 1) / F.lit(2.0) - F.floor((F.col("_n") - 1) / F.lit(2))
    ok = (F.col("_below") <= F.floor((F.col("_n") - 1) / F.lit(2))) & (F.col("_top") > F.ceil((F.col("_n") - 1) / F.lit(2)))
    exact = mid.filter(ok).select(key, (F.col("_v0") + frac * (F.col("_v1") - F.col("_v0"))).alias("median"))
    rest = bounds.join(exact.select(key), key, "left_anti").select(key)
    fallback = (df.join(rest, key, "left_semi").groupBy(key)
                .agg(F.percentile(v, F.lit(0.5)).alias("median")))
    return exact.unionByName(fallback)


def stale_outputs(product_runs: DataFrame, params_hash: str) -> DataFrame:
    """Successful outputs made with other parameters and not yet remade with the current ones."""
    ok = product_runs.filter("ok")
    current = ok.filter(F.col("params_hash") == params_hash).select("tile_path", "product").distinct()
    return (ok.filter(F.col("params_hash") != params_hash)
            .join(current, ["tile_path", "product"], "left_anti")
            .select("run_id", "tile_path", "product", "params_hash", "output_path"))
