"""Menu items that a loyalty member may like, from what similar members buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadside.functions.joins import broadcast_small
from roadside.operators.pos import distinct_orders

# Suggestions per member, and similar items that each bought item speaks for.
SUGGESTIONS = 5
NEIGHBOURS = 20


def _similar_items(baskets: DataFrame, neighbours: int) -> DataFrame:
    """The items most similar to each ``bought`` item: the cosine between the
    sets of members who bought them, in millionths.

    Members who bought the same items count as one basket with a weight, so
    pairs are formed once per kind of basket and not once per member.
    """
    kinds = baskets.groupBy("items").agg(F.count("*").alias("n"))
    # An item paired with itself counts its buyers.
    counts = (
        kinds.select("n", "items", F.explode("items").alias("bought"))
        .select("n", "bought", F.explode("items").alias("menu_item_id"))
        .groupBy("bought", "menu_item_id")
        .agg(F.sum("n").alias("together"))
    )
    buyers = counts.where("bought = menu_item_id")
    cosine = F.col("together") / F.sqrt(F.col("buyers").cast("double") * F.col("other_buyers"))
    nearest = Window.partitionBy("bought").orderBy(F.desc("similarity"), "menu_item_id")
    return (
        counts.where("bought <> menu_item_id")
        .join(buyers.select("bought", F.col("together").alias("buyers")), "bought")
        .join(buyers.select("menu_item_id", F.col("together").alias("other_buyers")), "menu_item_id")
        .select("bought", "menu_item_id", F.floor(cosine * 1e6).alias("similarity"))
        .withColumn("place", F.row_number().over(nearest))
        .where(F.col("place") <= neighbours)
        .drop("place")
    )


def member_item_suggestions(
    header: DataFrame,
    detail: DataFrame,
    members: DataFrame,
    menu: DataFrame,
    suggestions: int = SUGGESTIONS,
    neighbours: int = NEIGHBOURS,
) -> DataFrame:
    """Up to ``suggestions`` menu items per member that the member has not
    bought, best first, with the bought item that speaks most for each.

    An item scores the sum of its similarities to the member's items.  Equal
    scores go to the smaller item id.  Members who bought nothing yet are
    offered the items with the most buyers, without a score.  Refunds and items
    that left the menu do not count.
    """
    known, names = broadcast_small(
        members.select("customer_id").distinct(),
        menu.groupBy("menu_item_id").agg(F.min("menu_item_name").alias("menu_item_name")),
    )
    lines, orders = distinct_orders(
        detail.select("order_detail_id", "order_id", "menu_item_id", "quantity"), header.select("order_id", "customer_id")
    )
    orders = orders.where("customer_id IS NOT NULL")
    baskets = (
        lines.where("quantity > 0")
        .join(names, "menu_item_id", "left_semi")
        .join(orders, "order_id")
        .join(known, "customer_id", "left_semi")
        .groupBy("customer_id")
        .agg(F.array_sort(F.collect_set("menu_item_id")).alias("items"))
    )
    (similar,) = broadcast_small(_similar_items(baskets, neighbours))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "menu_item_id")
    scored = (
        baskets.select("customer_id", "items", F.explode("items").alias("bought"))
        .join(similar, "bought")
        .where(~F.array_contains("items", F.col("menu_item_id")))
        .groupBy("customer_id", "menu_item_id")
        .agg(
            F.sum("similarity").alias("score"),
            F.min_by("bought", F.struct(-F.col("similarity"), F.col("bought"))).alias("because_of"),
        )
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= suggestions)
        .select("customer_id", "rank", "menu_item_id", (F.col("score") / 1e6).alias("score"), "because_of")
    )
    popular = (
        baskets.select(F.explode("items").alias("menu_item_id"))
        .groupBy("menu_item_id")
        .agg(F.count("*").alias("buyers"))
        .orderBy(F.desc("buyers"), "menu_item_id")
        .limit(suggestions)
        .agg(F.array_sort(F.collect_list(F.struct(-F.col("buyers"), F.col("menu_item_id").alias("item")))).alias("top"))
    )
    offered = known.join(baskets, "customer_id", "left_anti").select(
        "customer_id", F.posexplode(popular.select("top.item").scalar()).alias("place", "menu_item_id")
    )
    first_offers = offered.selectExpr(
        "customer_id", "place + 1 AS rank", "menu_item_id", "CAST(NULL AS DOUBLE) AS score", "CAST(NULL AS BIGINT) AS because_of"
    )
    return scored.unionByName(first_offers).join(names, "menu_item_id").select(
        "customer_id", "rank", "menu_item_id", "menu_item_name", "score", "because_of"
    )
