"""Products grouped by what is bought together, for laying out the warehouse.

Two products are tied if clearly more orders hold both than chance would give products as popular. This keeps
a best-seller, which is in many orders with everything, from drawing all products into one group.
Labels then spread along the ties: each product takes the label with the most weight among its neighbours.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.operators.sales import product_pairs_bought_together
from stockflow.session import shared_dir

MOST_ROUNDS = 20
#: A tie needs this many standard deviations more orders than chance gives.
CLEARLY = 3.0


def ties(sold: DataFrame, min_orders: int = 3, min_support: float = 0.0001) -> DataFrame:
    """``product_id, other_id, weight``: pairs clearly more often in one order than by chance, in both directions."""
    pairs = product_pairs_bought_together(sold, min_orders, min_support)
    in_orders = sold.groupBy("product_id").agg(F.count_distinct("order_id").alias("n"))
    # A pair's support is its share of all orders, which gives their number back.
    chance = F.col("n_a") * F.col("n_b") * F.col("support") / F.col("orders")
    weighed = pairs.join(in_orders.toDF("product_a", "n_a"), "product_a").join(in_orders.toDF("product_b", "n_b"), "product_b") \
        .withColumn("weight", F.col("orders") - chance).filter(F.col("weight") > CLEARLY * F.sqrt(chance))
    return weighed.select(F.explode(F.array(
        F.struct(F.col("product_a").alias("product_id"), F.col("product_b").alias("other_id"), "weight"),
        F.struct(F.col("product_b").alias("product_id"), F.col("product_a").alias("other_id"), "weight"))).alias("tie")) \
        .select("tie.*")


def spread_labels(products: DataFrame, tied: DataFrame, most_rounds: int = MOST_ROUNDS) -> DataFrame:
    """``product_id, label``: each product with the label that weighs most among its neighbours.

    Of equal labels the product's own stays, else the smallest wins. In each round three in four of the
    products that want another label take it, at random, since neighbours that always changed together could swap labels for
    ever. It ends when none wants to change, or after ``most_rounds``.
    """
    labels = products.select("product_id", F.col("product_id").alias("label")).checkpoint()
    for number in range(most_rounds):
        near = tied.join(labels.toDF("other_id", "near"), "other_id").groupBy("product_id", "near") \
            .agg(F.round(F.sum("weight"), 6).alias("weight"))
        best = near.join(labels, "product_id").groupBy("product_id").agg(
            F.max_by("near", F.struct("weight", F.col("near") == F.col("label"), -F.col("near"))).alias("best"))
        wanted = labels.join(best, "product_id", "left") \
            .withColumn("wants", F.coalesce(F.col("best") != F.col("label"), F.lit(False))).checkpoint()
        if wanted.filter("wants").isEmpty():
            break
        turn = F.pmod(F.xxhash64("product_id", F.lit(number)), F.lit(4)) > 0
        labels = wanted.select("product_id", F.when(F.col("wants") & turn, F.col("best")).otherwise(F.col("label")).alias("label"))
    return labels


def product_neighbourhoods(sold: DataFrame) -> DataFrame:
    """``product_id, neighbourhood, products, inside_share`` for every product sold.

    ``neighbourhood`` is the smallest product id of the group, ``products`` its size, and ``inside_share`` the share of the
    product's ties that stay inside. A product without ties forms a neighbourhood of its own, with a null share.
    """
    shared_dir(sold.sparkSession)
    tied = ties(sold).checkpoint()
    labels = spread_labels(sold.filter("product_id IS NOT NULL").select("product_id").distinct(), tied)
    groups = labels.groupBy("label").agg(F.min("product_id").alias("neighbourhood"), F.count(F.lit(1)).alias("products"))
    placed = labels.join(groups, "label").select("product_id", "neighbourhood", "products")
    sides = [placed.select(F.col("product_id").alias(c), F.col("neighbourhood").alias(f"{c}_in")) for c in ("product_id", "other_id")]
    inside = F.when(F.col("product_id_in") == F.col("other_id_in"), F.col("weight")).otherwise(0.0)
    shares = reduce(lambda df, side: df.join(side, side.columns[0]), sides, tied) \
        .groupBy("product_id").agg((F.sum(inside) / F.sum("weight")).alias("inside_share"))
    return placed.join(shares, "product_id", "left")
