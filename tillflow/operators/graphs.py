"""Graph algorithms over the page log: the device-account graph and page and product transition graphs.

Each iteration uses only joins and partial aggregations, so high-degree nodes are not a bottleneck. Lineage
is truncated by checkpointing to shared storage, so executor loss only reruns iterations since the last checkpoint.
"""

from datetime import timedelta
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.folders import materialize
from tillflow.functions.times import to_millis
from tillflow.operators.joins import enable_skew_split
from tillflow.operators.journeys import PAYMENT_PAGE
from tillflow.operators.products import PRODUCT_DETAIL_PAGE_ID, extract_product_clicks
from tillflow.operators.traffic import (
    build_device_sequences,
    is_entry,
    add_page_event_time,
)

BROWSING_PAUSE = timedelta(minutes=30)

_CHECKPOINT_INTERVAL = 5
# Sentinel node ID. It cannot collide with a SKU because page item IDs are unsigned.
_ALL_SKUS_NODE = -1


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edge list ``(a, b)`` with its ``component``, identified by one of its nodes.

    Uses randomized contraction: each iteration merges every node into the node with the smallest hash among
    itself and its neighbours. The graph shrinks by a constant factor per iteration, so even a long chain
    converges in O(log n) iterations.
    """
    mappings = []
    edges = materialize(edges.distinct(), "edges")
    for iteration in count():
        endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
        min_hash = F.least(
            *(
                F.struct(F.xxhash64(side, F.lit(iteration)), F.col(side).alias("id"))
                for side in "ab"
            )
        )
        mapping = materialize(
            endpoints.groupBy("node").agg(F.min(min_hash)["id"].alias("component")),
            "merges",
        )
        mappings.append(mapping)
        for side in "ab":
            edges = (
                edges.join(mapping.toDF(side, "into"), side)
                .drop(side)
                .withColumnRenamed("into", side)
            )
        edges = edges.filter("a != b").select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = materialize(edges.distinct(), "edges")
        if edges.isEmpty():
            break

    labels = mappings.pop()
    for previous_mapping in reversed(mappings):
        relabelled = previous_mapping.join(
            labels.toDF("component", "final"), "component", "left"
        )
        labels = relabelled.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return materialize(labels, "components")


def propagate(values: DataFrame, edges: DataFrame, steps: int) -> DataFrame:
    """Propagate ``values`` ``(node, value)`` along ``edges`` ``(source, target, share)`` for ``steps`` iterations.

    Nodes that receive no contribution are omitted from the result.
    """
    edges = materialize(edges, "flows").withColumnRenamed("source", "node")
    for step in range(1, steps + 1):
        weighted_sum = F.sum(F.col("value") * F.col("share")).alias("value")
        values = (
            edges.join(values, "node")
            .groupBy(F.col("target").alias("node"))
            .agg(weighted_sum)
        )
        should_checkpoint = step % _CHECKPOINT_INTERVAL == 0 or step == steps
        values = (
            materialize(values, "values")
            if should_checkpoint
            else enable_skew_split(values)
        )
    return values


def resolve_visitor_identity(pages: DataFrame) -> DataFrame:
    """Map each device to a visitor: the devices linked by shared accounts, identified by their minimum ``mid``."""
    sign_ins = materialize(pages.select("mid", "uid").distinct(), "sign-ins")
    # Represent each device by one of its accounts, which gives a much smaller account-only graph.
    devices = materialize(
        sign_ins.groupBy("mid").agg(F.min("uid").alias("node")), "devices"
    )
    account_edges = (
        sign_ins.join(devices, "mid")
        .filter("uid != node")
        .selectExpr("node AS a", "uid AS b")
    )
    components = connected_components(account_edges)

    signed_in = devices.filter(F.isnotnull("node")).join(components, "node", "left")
    members = signed_in.select(
        "mid", F.coalesce("component", "node").alias("component")
    )
    visitors = members.groupBy("component").agg(
        F.min("mid").alias("visitor_id"), F.count("*").alias("device_ct")
    )
    user_counts = components.groupBy("component").agg(F.count("*").alias("user_ct"))
    visitors = materialize(
        visitors.join(user_counts, "component", "left").fillna(1, ["user_ct"]),
        "visitors",
    )
    resolved = members.join(visitors, "component").drop("component")
    anonymous = devices.filter(F.isnull("node"))
    return resolved.unionByName(
        anonymous.selectExpr(
            "mid", "mid AS visitor_id", "1L AS device_ct", "0L AS user_ct"
        )
    )


def compute_sku_pagerank(pages: DataFrame, steps: int, damping: float) -> DataFrame:
    """Compute the PageRank of each clicked SKU, where edges are a device's consecutive clicks on different SKUs."""
    clicks = materialize(
        extract_product_clicks(pages).select("mid", "ts", "seq", "sku_id"), "clicks"
    )
    click_pairs = build_device_sequences(clicks).with_next(
        clicks, next_ts=F.col("ts"), next_sku=F.col("sku_id")
    )
    is_edge = (F.col("next_sku") != F.col("sku_id")) & (
        F.col("next_ts") - F.col("ts") <= to_millis(BROWSING_PAUSE)
    )
    transitions = click_pairs.groupBy(
        F.col("sku_id").alias("source"),
        F.when(is_edge, F.col("next_sku")).alias("target"),
    )
    transitions = materialize(
        transitions.agg(F.count("*").alias("weight")), "sku-moves"
    )
    edges = transitions.filter(F.isnotnull("target"))
    skus = transitions.groupBy("source").agg(
        F.sum(F.when(F.isnotnull("target"), F.col("weight"))).alias("out_weight")
    )
    skus = materialize(skus, "skus")
    sku_count = max(skus.count(), 1)

    # Teleportation distributes part of each score uniformly. A virtual node holds the resulting per-SKU amount
    # and propagates it on behalf of all SKUs, which avoids a global aggregation in each iteration.
    damped_edges = edges.join(skus, "source").select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("out_weight")).alias("share"),
    )
    teleport = F.when(F.isnull("out_weight"), 1.0).otherwise(1.0 - damping) / sku_count
    sku_edges = damped_edges.unionByName(
        skus.select(
            "source", F.lit(_ALL_SKUS_NODE).alias("target"), teleport.alias("share")
        )
    )
    virtual_edges = (
        sku_edges.groupBy("target")
        .agg(F.sum("share").alias("share"))
        .withColumn("source", F.lit(_ALL_SKUS_NODE))
    )
    initial = pages.sparkSession.range(1).select(
        F.lit(_ALL_SKUS_NODE).alias("node"), F.lit(1 / sku_count).alias("value")
    )
    values = propagate(initial, sku_edges.unionByName(virtual_edges), steps)

    teleport_score = (
        values.filter(F.col("node") == _ALL_SKUS_NODE).select("value").scalar()
    )
    in_weights = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("in_weight")
    )
    ranked = (
        skus.selectExpr("source AS node")
        .join(values, "node", "left")
        .join(in_weights, "node", "left")
        .fillna(0)
    )
    return ranked.select(
        F.col("node").alias("sku_id"),
        "in_weight",
        (F.col("value") + teleport_score).alias("score"),
    )


def compute_conversion_probabilities(pages: DataFrame, steps: int) -> DataFrame:
    """Compute the probability of reaching payment within ``steps`` transitions from each page or product page."""
    pages = add_page_event_time(pages).filter(F.isnotnull("page_id"))
    state = F.struct(
        "page_id",
        F.when(F.col("page_id") == PRODUCT_DETAIL_PAGE_ID, F.col("item")).alias("item"),
    )
    page_pairs = build_device_sequences(pages).with_next(
        pages, next_state=state, leaves=is_entry()
    )
    transitions = page_pairs.groupBy(
        state.alias("state"),
        F.when(~F.col("leaves"), F.col("next_state")).alias("next_state"),
    )
    transitions = materialize(
        transitions.agg(F.count("*").alias("move_ct"), F.min("seq").alias("seq")),
        "page-moves",
    )
    # Use each state's minimum seq as a surrogate key, since the iterations join much faster on numbers than strings.
    states = transitions.groupBy("state").agg(
        F.min("seq").alias("node"), F.sum("move_ct").alias("view_ct")
    )
    states = materialize(states, "page-states")

    # Probability propagates backwards, from a transition's destination to its origin. Payment is an absorbing state.
    is_payment = F.col("state.page_id") == PAYMENT_PAGE
    destinations = states.selectExpr("state AS next_state", "node AS source")
    outgoing = (
        transitions.filter(~is_payment)
        .join(states, "state")
        .join(destinations, "next_state")
    )
    edges = outgoing.selectExpr(
        "source", "node AS target", "move_ct / view_ct AS share"
    )
    payment_state = states.filter(is_payment)
    edges = edges.unionByName(
        payment_state.selectExpr("node AS source", "node AS target", "1D AS share")
    )
    probabilities = propagate(
        payment_state.selectExpr("node", "1D AS value"), edges, steps
    )
    return states.join(probabilities, "node", "left").selectExpr(
        "state.*", "view_ct", "coalesce(value, 0D) AS chance"
    )
