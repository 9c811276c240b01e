"""Test the iterative jobs and market basket analysis against brute-force Python implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from comparison import collect_sorted_rows, run_sql
from shop_builder import line, page

from tillflow.operators.merchandising import find_co_purchased_skus
from tillflow.plans import merchandising
from tillflow.plans.datasets_sql import CLICKS, PAGES
from tillflow.sources.shop import ShopReader


def find_visitors_by_flood_fill(data_dir: str) -> list[tuple]:
    users_by_device = defaultdict(set)
    devices_by_user = defaultdict(set)
    for mid, uid in collect_sorted_rows(
        run_sql("SELECT DISTINCT mid, uid FROM page_log", data_dir)
    ):
        users_by_device[mid] |= {uid} - {None}
        devices_by_user[uid].add(mid)
    visitors = {}
    for root_mid in sorted(users_by_device):
        if root_mid not in visitors:
            component, frontier = set(), {root_mid}
            while frontier:
                component |= frontier
                frontier = {
                    neighbor
                    for mid in frontier
                    for uid in users_by_device[mid]
                    for neighbor in devices_by_user[uid]
                } - component
            users = set().union(*(users_by_device[mid] for mid in component))
            visitors |= {
                mid: (mid, root_mid, len(component), len(users)) for mid in component
            }
    return sorted(visitors.values())


def test_browse_rank_matches_reference_pagerank(spark, any_shop_dir):
    clicks = collect_sorted_rows(
        run_sql(f"SELECT mid, ts, seq, sku_id FROM ({CLICKS})", any_shop_dir)
    )
    edges = Counter(
        (sku, next_sku)
        for (mid, ts, _, sku), (next_mid, next_ts, _, next_sku) in pairwise(clicks)
        if mid == next_mid and sku != next_sku and next_ts - ts <= 1_800_000
    )
    out_degree, in_degree = (
        Counter(edge[endpoint] for edge in edges.elements()) for endpoint in (0, 1)
    )
    skus = sorted({click[3] for click in clicks})
    scores = dict.fromkeys(skus, 1 / len(skus))
    for _ in range(20):
        contributions = dict.fromkeys(
            skus, sum(scores[sku] for sku in skus if not out_degree[sku]) / len(skus)
        )
        for (source, target), weight in edges.items():
            contributions[target] += scores[source] * weight / out_degree[source]
        scores = {sku: 0.15 / len(skus) + 0.85 * contributions[sku] for sku in skus}

    expected = [
        (sku, in_degree[sku], pytest.approx(scores[sku], rel=1e-10)) for sku in skus
    ]
    assert (
        collect_sorted_rows(merchandising.sku_browse_rank(spark, any_shop_dir))
        == expected
    )


def test_pair_counts_are_exact_when_large_baskets_are_split(spark, shop):
    rng = random.Random(3)
    baskets = [
        sorted(rng.sample(range(60), size))
        for size in [55, 30, 30, *(rng.randint(1, 5) for _ in range(80))]
    ]
    shop.add(
        "order_detail",
        *(
            line(0, order_id, 0, sku_id=sku)
            for order_id, basket in enumerate(baskets)
            for sku in basket
        ),
    )
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    pairs_df = find_co_purchased_skus(
        ShopReader(spark, shop.dir).table("order_detail"), block=4
    )
    assert [row[:3] for row in collect_sorted_rows(pairs_df)] == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= 2
    )


def test_single_huge_basket_does_not_cause_pair_explosion(spark):
    skus_df = spark.range(200_000).withColumnRenamed("id", "sku_id")
    lines_df = skus_df.selectExpr(
        "sku_id", "explode(array(-1L, sku_id DIV 2)) AS order_id"
    )
    assert find_co_purchased_skus(lines_df).count() == 100_000
