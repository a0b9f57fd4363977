"""Approximate answers with stated error bounds, and reproducible sampling.

These trade exactness for bounded memory and shuffle: HyperLogLog sketches
(Apache DataSketches, ``hll_sketch_agg``) for distinct counts, a quantile
sketch for medians and a frequent-items sketch (``approx_top_k``) for frequent values.
Each result is independent of how rows are spread over tasks, up to its error bound.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.plans.current import condition_pieces

# log2 of the number of HLL buckets: relative standard error about
# 1.04 / 2^(16/2) = 0.4%, so a 2% bound is five standard errors.  Sketches of
# different tasks merge exactly, so the estimate does not depend on how rows
# are spread.
HLL_LG_K = 16
MEDIAN_ACCURACY = 10_000
HASH_RESOLUTION = 1 << 53
# A frequent-items sketch with room for m counters, of which it fills three
# quarters, is off by at most 3.5 / m of all items.
ITEMS_ERROR, ITEMS_FILL = 3.5, 0.75


def approx_distinct_studies(trials: DataFrame) -> DataFrame:
    """Estimated number of distinct non-NULL study ids."""
    return trials.agg(F.hll_sketch_estimate(F.hll_sketch_agg("study_id", HLL_LG_K)).cast("bigint").alias("n"))


def approx_distinct_sponsors_per_type(trials: DataFrame) -> DataFrame:
    """Estimated number of distinct non-NULL sponsors per study type."""
    return trials.groupBy("study_type").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("sponsor", HLL_LG_K)), F.lit(0))
         .cast("bigint").alias("sponsors"))


def approx_median_completion_by_type(trials: DataFrame) -> DataFrame:
    """Approximate median completion date per study type, with the exact number of dates."""
    dated = trials.where(F.col("completion_date").isNotNull())
    return dated.groupBy("study_type").agg(
        F.percentile_approx("completion_date", 0.5, MEDIAN_ACCURACY).alias("median_date"),
        F.count(F.lit(1)).alias("n"))


def frequent_values(values: DataFrame, column: str, k: int, eps: float) -> DataFrame:
    """The ``k`` most frequent values of a column with estimated counts ``n``, each within ``eps`` of all rows."""
    tracked = max(k, ceil(ITEMS_ERROR / eps * ITEMS_FILL))
    top = values.agg(F.call_function("approx_top_k", F.col(column), F.lit(k), F.lit(tracked)).alias("top"))
    return top.select(F.inline("top").alias(column, "n")).orderBy(F.desc("n"), F.asc(column))


def approx_top_conditions(trials: DataFrame, k: int = 5, eps: float = 0.001) -> DataFrame:
    """The k most frequent conditions with estimated counts, in one pass."""
    return frequent_values(condition_pieces(trials), "condition", k, eps)


def hash_fraction(seed: int, *keys: str):
    """A pseudo-random number in [0, 1) determined by the seed and the row's keys."""
    hashed = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    return F.pmod(hashed, F.lit(HASH_RESOLUTION)).cast("double") / F.lit(float(HASH_RESOLUTION))


def sample_rows(df: DataFrame, fraction: float, seed: int, keys: list[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The decision is a hash of the seed and the row's key, so the same seed
    and input give the same rows however the input is partitioned, and copies
    of a key are kept or dropped together.
    """
    return df.where(hash_fraction(seed, *keys) < F.lit(fraction))
