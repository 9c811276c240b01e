"""Evaluate the trained models against simple baselines on holdout data."""

import math
from collections import Counter, defaultdict

import numpy as np
from comparison import collect_sorted_rows, run_sql
from shop_builder import DAY_MS, click, entry, order, page

from tillflow.plans import merchandising
from tillflow.plans.datasets_sql import CLICKS, ORDERS, total

HOLDOUT_FILTER = "dt >= DATE '2024-01-03'"


def log_loss(outcomes: list[tuple[bool, float]]) -> float:
    return -sum(
        math.log(probability if label else 1 - probability)
        for label, probability in outcomes
    ) / len(outcomes)


def test_recommendations_exclude_viewed_skus_and_approach_popularity_baseline(
    spark, sample_dir
):
    train_views = defaultdict(set)
    holdout_views = defaultdict(set)
    sql = f"SELECT uid, sku_id, {HOLDOUT_FILTER} FROM ({CLICKS}) WHERE uid IS NOT NULL"
    for uid, sku, is_holdout in collect_sorted_rows(run_sql(sql, sample_dir)):
        (holdout_views if is_holdout else train_views)[uid].add(sku)
    viewer_counts = Counter(sku for skus in train_views.values() for sku in skus)
    popular_skus = sorted(viewer_counts, key=lambda sku: (-viewer_counts[sku], sku))

    recommendations = defaultdict(list)
    for uid, rank, sku, score in collect_sorted_rows(
        merchandising.sku_recommendations(spark, sample_dir)
    ):
        recommendations[uid].append((-score, sku))
        assert (
            rank == len(recommendations[uid])
            and sku in viewer_counts
            and sku not in train_views[uid]
        )
    assert recommendations.keys() == train_views.keys()
    assert all(
        len(user_recs) == 10 and user_recs == sorted(set(user_recs))
        for user_recs in recommendations.values()
    )
    hits = sum(
        sku in holdout_views[uid]
        for uid in train_views
        for _, sku in recommendations[uid]
    )
    baseline_hits = sum(
        sku in holdout_views[uid]
        for uid in train_views
        for sku in [sku for sku in popular_skus if sku not in train_views[uid]][:10]
    )
    assert hits >= 0.7 * baseline_hits > 0


def test_recommendations_are_personalized_and_limited_to_unseen_skus(spark, shop):
    views = {uid: [1, 2] for uid in range(20)} | {uid: [3, 4] for uid in range(20, 35)}
    views |= {100: [1], 101: [3], 102: [1, 2, 3, 4]}
    shop.add(
        "page_log",
        *(
            click("m", n, sku, uid=uid)
            for uid, skus in views.items()
            for n, sku in enumerate(skus)
        ),
    )
    shop.add("page_log", click("m", 2 * DAY_MS, 9, uid=100))
    recommendations = defaultdict(list)
    for uid, _, sku, _ in collect_sorted_rows(
        merchandising.sku_recommendations(spark, shop.dir)
    ):
        recommendations[uid].append(sku)
    assert (recommendations[100], recommendations[101], recommendations[102]) == (
        [2, 3, 4],
        [4, 2, 1],
        [],
    )


def test_recommendations_use_rare_transitions_in_dense_catalog(spark, shop):
    # All SKUs are equally popular, and each co-occurs once with each of the 60 other SKUs of the same parity.
    pairs = [
        (sku_a, sku_b) for sku_a in range(122) for sku_b in range(sku_a % 2, sku_a, 2)
    ]
    shop.add(
        "page_log",
        *(
            click("m", n, sku, uid=uid)
            for uid, skus in enumerate(pairs)
            for n, sku in enumerate(skus)
        ),
    )
    recommendations = collect_sorted_rows(
        merchandising.sku_recommendations(spark, shop.dir)
    )
    assert len(recommendations) == 10 * len(pairs)
    assert all(sku % 2 == pairs[uid][0] % 2 for uid, _, sku, _ in recommendations)


def test_buyer_segments_have_exact_rfm_features_and_compact_clusters(spark, sample_dir):
    rfm_sql = f"""
        SELECT user_id, max(max(t::DATE)) OVER () - max(t::DATE), count(*), {total("total_amount")}
        FROM (SELECT DISTINCT * FROM ({ORDERS})) WHERE user_id IS NOT NULL AND t IS NOT NULL GROUP BY user_id
    """
    buyers = collect_sorted_rows(merchandising.buyer_segments(spark, sample_dir))
    assert [row[:4] for row in buyers] == collect_sorted_rows(
        run_sql(rfm_sql, sample_dir)
    )

    features = np.array(
        [
            [recency, math.log1p(frequency), math.log1p(max(spend, 0))]
            for _, recency, frequency, spend, _ in buyers
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row[4] for row in buyers]) - 1
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.97
    assert ((features - centroids[segments]) ** 2).sum() <= (features**2).sum() / 2


def test_identical_buyers_are_assigned_to_one_segment(spark, shop):
    shop.add("order_info", *(order(n, 0, user_id=n) for n in range(3)))
    assert {
        row[-1]
        for row in collect_sorted_rows(merchandising.buyer_segments(spark, shop.dir))
    } == {1}
