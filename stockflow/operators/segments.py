"""Client segments by recency, frequency and value of purchases (RFM)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUINTILES = [0.2, 0.4, 0.6, 0.8]

# Segment rules, checked in order: name and condition on the 1..5 scores.
SEGMENT_RULES = (
    ("champions", "r_score >= 4 AND f_score >= 4 AND m_score >= 4"),
    ("loyal", "r_score >= 3 AND f_score >= 4"),
    ("big_spenders", "m_score >= 5 AND r_score >= 2"),
    ("new", "r_score >= 4 AND f_score <= 1"),
    ("promising", "r_score >= 4"),
    ("at_risk", "r_score <= 2 AND (f_score >= 4 OR m_score >= 4)"),
    ("hibernating", "r_score <= 2 AND f_score <= 2"),
    ("needs_attention", "TRUE"),
)


def _score(c: Column, cuts: list[float], higher_is_better: bool) -> Column:
    """1..5 by position among the quintile cut points."""
    above = sum((c > F.lit(x)).cast("int") for x in cuts)
    return (F.lit(1) + above) if higher_is_better else (F.lit(5) - above)


def customer_segments(placed_orders: DataFrame, persons: DataFrame) -> DataFrame:
    """Per registered client and buyer: recency in days, order count, spend, RFM scores, segment.

    Recency is measured to the last order day of the data. Quintile cut
    points come from ``percentile_approx``, a mergeable summary, so scoring
    needs no global sort. Clients without purchases are ``no_purchase``.
    """
    per_customer = placed_orders.groupBy("customer_id").agg(
        F.max("ordered_at").alias("_last"), F.count(F.lit(1)).alias("frequency"),
        F.sum("total").alias("monetary"))
    as_of = placed_orders.agg(F.max(F.to_date("ordered_at"))).first()[0]
    scored = per_customer.withColumn("recency_days", F.datediff(F.lit(as_of), F.to_date("_last")))
    cuts = scored.agg(
        F.percentile_approx("recency_days", QUINTILES, 10_000).alias("r"),
        F.percentile_approx("frequency", QUINTILES, 10_000).alias("f"),
        F.percentile_approx(F.col("monetary").cast("double"), QUINTILES, 10_000).alias("m")).first()
    r_cuts, f_cuts, m_cuts = (list(cuts[k] or []) for k in ("r", "f", "m"))
    scored = scored.select(
        "customer_id", "recency_days", "frequency", "monetary",
        _score(F.col("recency_days"), r_cuts, False).alias("r_score"),
        _score(F.col("frequency"), f_cuts, True).alias("f_score"),
        _score(F.col("monetary").cast("double"), m_cuts, True).alias("m_score"))
    segment = None
    for name, rule in SEGMENT_RULES:
        cond = F.expr(rule)
        segment = F.when(cond, F.lit(name)) if segment is None else segment.when(cond, F.lit(name))
    scored = scored.withColumn("segment", segment)
    clients = persons.select("customer_id").distinct()
    return clients.join(scored, "customer_id", "full").select(
        "customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
        F.coalesce(F.col("segment"), F.lit("no_purchase")).alias("segment"))
