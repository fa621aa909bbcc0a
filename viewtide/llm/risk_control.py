"""Calibration of rule cutoffs with a statistical guarantee on the false rejection rate.

In each stratum, a rule's candidate cutoffs are Tukey fences: the upper quartile of its measure plus
a multiple of the interquartile range (IQR). The multiplier is selected on a labelled holdout set.
Candidates are tested from largest to smallest, and each is accepted if an exact binomial test shows
that the combined false rejection rate of all rules is within the limit. Fixed-sequence testing
spends the error budget once per stratum, and a Bonferroni correction splits it across strata
(Angelopoulos et al., "Learn then Test", 2021).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtide.llm.expressions import index_range, let
from viewtide.llm.findings import join_materialized
from viewtide.storage.scratch import Materialized

# Histogram resolution for measures in [0, 1]. Quartiles are accurate to within 1 / _STEPS.
_STEPS = 1000


@dataclass(frozen=True)
class Guarantee:
    """A bound on the false rejection rate that holds across all strata.

    With probability at least ``confidence``, no stratum rejects more than ``max_false_rejection``
    of its good documents. ``fences`` lists the candidate IQR multipliers.
    """

    max_false_rejection: float = 0.03
    confidence: float = 0.95
    fences: Sequence[float] = (3, 4, 5, 6, 8, 10, 12, 16, 20, 24, 32, 48, 64)

    def __post_init__(self) -> None:
        if not (0 < self.max_false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError(
                "max_false_rejection and confidence must lie strictly between 0 and 1"
            )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Compute the exact binomial P(X <= ``successes``), summing in log space to avoid underflow."""

    def make_state(term: Column, total: Column) -> Column:
        return F.struct(term.alias("term"), total.alias("total"))

    def add_term(acc: Column, k: Column) -> Column:
        total = acc["total"]
        log_ratio = F.log((trials - k) / (k + 1)) + math.log(
            probability / (1 - probability)
        )
        return let(
            acc["term"] + log_ratio,
            lambda term: make_state(
                term, F.greatest(term, total) + F.log1p(F.exp(-F.abs(term - total)))
            ),
        )

    log_p0 = trials * math.log1p(-probability)
    return F.exp(
        F.aggregate(index_range(successes), make_state(log_p0, log_p0), add_term)[
            "total"
        ]
    )


def calibrate(
    population: DataFrame,
    holdout: DataFrame,
    min_spreads: Sequence[float],
    guarantee: Guarantee,
) -> DataFrame:
    """Return ``cutoffs`` and test statistics for each ``stratum`` where a fence passes the test.

    Both inputs have a non-null ``stratum`` and an array of ``measures``, where higher is worse.
    ``holdout`` must contain distinct good documents and be disjoint from ``population``.
    ``min_spreads`` sets a lower bound on the interquartile range of each measure.
    """
    scales = Materialized(_compute_scales(population, min_spreads))
    fence = F.explode(F.lit([float(multiplier) for multiplier in guarantee.fences]))
    cutoffs = F.transform(
        "scales", lambda scale: scale["upper"] + F.col("fence") * scale["spread"]
    )
    is_rejected = F.array_contains(exceeds_cutoffs("measures", cutoffs), True)
    counts = (
        join_materialized(holdout, scales, "stratum")
        .withColumn("fence", fence)
        .groupBy("stratum", "scales", "fence")
        .agg(F.count("*").alias("n_good"), F.count_if(is_rejected).alias("n_rejected"))
    )
    max_risk = guarantee.max_false_rejection
    alpha = (1 - guarantee.confidence) / max(scales.count, 1)
    # Rejections never decrease as the fence narrows, so taking the narrowest passing fence is
    # equivalent to fixed-sequence testing.
    test_result = F.struct(
        "fence", cutoffs.alias("cutoffs"), "n_good", "n_rejected", "p_value"
    )
    return (
        counts.withColumn(
            "p_value", binomial_cdf(F.col("n_rejected"), F.col("n_good"), max_risk)
        )
        .filter(F.col("p_value") <= alpha)
        .groupBy("stratum")
        .agg(F.min(test_result).alias("narrowest"))
        .select("stratum", "narrowest.*")
    )


def exceeds_cutoffs(measures: Column | str, cutoffs: Column | str) -> Column:
    """Return a boolean array indicating whether each rule's measure exceeds its cutoff."""
    return F.zip_with(measures, cutoffs, lambda measure, cutoff: measure > cutoff)


def _compute_scales(df: DataFrame, min_spreads: Sequence[float]) -> DataFrame:
    """Compute each measure's upper quartile and spread per ``stratum`` from a full histogram."""
    histogram = (
        df.select("stratum", F.posexplode("measures").alias("rule", "measure"))
        .groupBy(
            "stratum",
            "rule",
            (F.ceil(F.col("measure") * _STEPS) / _STEPS).alias("value"),
        )
        .count()
    )
    rule_window = Window.partitionBy("stratum", "rule")
    cdf = F.sum("count").over(rule_window.orderBy("value")) / F.sum("count").over(
        rule_window
    )
    q1, q3 = (
        F.min(F.when(F.col("reached") >= q, F.col("value"))) for q in (0.25, 0.75)
    )
    spread = F.greatest(q3 - q1, F.lit(list(min_spreads))[F.col("rule")])
    return (
        histogram.repartition("stratum")
        .withColumn("reached", cdf)
        .groupBy("stratum", "rule")
        .agg(q3.alias("upper"), spread.alias("spread"))
        .groupBy("stratum")
        .agg(
            F.sort_array(F.collect_list(F.struct("rule", "upper", "spread"))).alias(
                "scales"
            )
        )
    )
