"""Models trained on the warehouse's fact tables: bounce prediction, recommendations and buyer segmentation."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.folders import materialize
from tillflow.functions.numbers import sum_money
from tillflow.operators.joins import enable_skew_split
from tillflow.operators.orders import orders_with_event_time
from tillflow.operators.ranking import get_top_n_per_group
from tillflow.operators.sequences import Sequences
from tillflow.operators.traffic import classify_entries
from tillflow.operators.windows import union_all
from tillflow.schemas import SEGMENT

# Features that are available when an entry event arrives.
ARRIVAL_FEATURES = [*SEGMENT.names, "page_id", "hour"]

# Precision of the Gaussian prior on each coefficient (L2 regularization). Prevents overfitting rare areas and hours.
_PRIOR_PRECISION = 10.0
# Added to each SKU's transition total, so that one or two transitions give only a low affinity.
_TRANSITION_SMOOTHING = 20.0
# Shares are fixed-point integers at this scale, so that scores do not depend on summation order.
_FIXED_POINT_SCALE = 10**15
# Sentinel ID for the popularity-only ranking. It cannot collide with a SKU because page item IDs are unsigned.
_NO_SKU = -1


def label_entries(pages: DataFrame) -> DataFrame:
    """Return each entry with its arrival features and ``bounced`` label."""
    entries = classify_entries(pages).withColumn(
        "hour", F.hour(F.timestamp_millis("ts")).cast("string")
    )
    return entries.select(
        "seq", "ts", *ARRIVAL_FEATURES, (F.col("outcome") != "stayed").alias("bounced")
    )


def fit_bounce_model(entries: DataFrame) -> PipelineModel:
    """Fit a logistic regression on hashed features, which needs no vocabulary and handles unseen values.

    Entries with identical features and label are aggregated into one weighted example, so the training set
    is bounded by feature cardinality instead of traffic volume.
    """
    examples = entries.groupBy(
        *ARRIVAL_FEATURES, F.col("bounced").cast("long").alias("label")
    ).count()
    # Add one featureless example per class to keep every probability strictly between 0 and 1.
    smoothing = entries.sparkSession.range(2, numPartitions=1).selectExpr(
        "id AS label", "1L AS count"
    )
    examples = materialize(union_all([examples, smoothing]), "bounce-examples")
    total_weight = examples.agg(F.sum("count")).first()[0]
    stages = [
        FeatureHasher(
            inputCols=ARRIVAL_FEATURES, outputCol="features", numFeatures=2**14
        ),
        LogisticRegression(
            weightCol="count",
            regParam=_PRIOR_PRECISION / total_weight,
            standardization=False,
            tol=1e-4,
        ),
    ]
    return Pipeline(stages=stages).fit(examples)


def score_entries(model: PipelineModel, entries: DataFrame) -> DataFrame:
    """Return each entry's label and the bounce probability predicted by ``model``."""
    return model.transform(entries).select(
        "seq", "bounced", vector_to_array("probability")[1].alias("p_bounce")
    )


def recommend_skus(clicks: DataFrame, limit: int) -> DataFrame:
    """Recommend the top ``limit`` SKUs for each signed-in user, excluding those they have already clicked.

    A SKU's appeal is its popularity (share of all views) plus its maximum affinity to any SKU the user viewed.
    The score is the appeal divided by the total popularity of the user's unseen SKUs. There is no minimum support
    for SKU pairs, but no user-SKU cross join is needed: each top SKU gets its appeal from the popularity ranking
    or a viewed SKU's neighbour ranking, and must be among the first ``limit`` unseen SKUs in that ranking.
    """
    clicks = materialize(
        clicks.filter(F.isnotnull("uid")).select("uid", "ts", "seq", "sku_id"), "clicks"
    )
    seen = materialize(clicks.select("uid", "sku_id").distinct(), "seen")
    popularity = seen.groupBy("sku_id").agg(
        F.floor(F.count("*") / max(seen.count(), 1) * _FIXED_POINT_SCALE).alias(
            "popularity"
        )
    )
    popularity = materialize(popularity, "popular")
    unseen_share = (_FIXED_POINT_SCALE - F.sum("popularity")).alias("unseen_share")
    users = (
        seen.join(popularity, "sku_id")
        .groupBy("uid")
        .agg(F.count("*").alias("seen_ct"), unseen_share)
    )
    users = materialize(users, "users")

    baseline = popularity.select(
        F.lit(_NO_SKU).alias("viewed"), "sku_id", F.lit(0).alias("affinity")
    )
    pair_scores = (
        _compute_affinities(clicks).unionByName(baseline).join(popularity, "sku_id")
    )
    pair_scores = pair_scores.selectExpr(
        "viewed", "sku_id", "-(popularity + affinity) AS minus_appeal"
    )
    pair_scores = materialize(pair_scores, "appeals")
    rankings = Sequences.of(
        pair_scores, ["viewed"], ["minus_appeal", "sku_id"]
    ).with_row_number(pair_scores, "rank")
    ranking_lengths = enable_skew_split(
        pair_scores.groupBy("viewed").agg(F.count("*").alias("length"))
    )

    seed_skus = (
        seen.toDF("uid", "viewed")
        .union(users.select("uid", F.lit(_NO_SKU)))
        .join(users, "uid")
    )
    ranks = F.sequence(F.lit(1), F.least("length", F.col("seen_ct") + limit))
    candidates = seed_skus.join(ranking_lengths, "viewed").withColumn(
        "rank", F.explode(ranks)
    )
    candidates = candidates.join(enable_skew_split(rankings), ["viewed", "rank"])
    score = F.try_divide(-F.min("minus_appeal"), F.max("unseen_share")).alias("score")
    scored = (
        candidates.groupBy("uid", "sku_id")
        .agg(score)
        .join(seen, ["uid", "sku_id"], "anti")
    )
    return get_top_n_per_group(
        scored, ["uid"], [F.desc("score"), F.asc("sku_id")], limit
    )


def build_buyer_profiles(order_info: DataFrame) -> DataFrame:
    """Compute RFM features per buyer: recency in days (as of the latest order overall), order count and spend."""
    orders = orders_with_event_time(order_info).filter(F.isnotnull("user_id"))
    orders = orders.select(
        "order_id", "user_id", "order_time", "total_amount"
    ).distinct()
    buyers = orders.groupBy("user_id").agg(
        F.max("order_time").alias("latest"),
        F.count("*").alias("order_ct"),
        sum_money("total_amount").alias("spend"),
    )
    recency = F.datediff(buyers.agg(F.max("latest")).scalar(), "latest")
    return buyers.select("user_id", recency.alias("recency_days"), "order_ct", "spend")


def segment_buyers(profiles: DataFrame, num_segments: int) -> DataFrame:
    """Cluster standardized profiles with k-means and add a ``segment`` column, numbered by ascending spend."""
    profiles = materialize(profiles, "buyers")
    features = [
        F.col("recency_days"),
        F.log1p("order_ct"),
        F.log1p(F.greatest("spend", F.lit(0))),
    ]
    moments = (
        F.struct(F.avg(feature).alias("mean"), F.stddev_pop(feature).alias("sd"))
        for feature in features
    )
    feature_stats = profiles.agg(*moments).first()
    if not any(stats.sd for stats in feature_stats):
        return profiles.withColumn("segment", F.lit(1))

    standardized = (
        (feature - stats.mean) / (stats.sd or 1.0)
        for feature, stats in zip(features, feature_stats)
    )
    vectorized = profiles.withColumn(
        "features", array_to_vector(F.array(*standardized))
    )
    model = KMeans(k=num_segments, seed=1, maxIter=100, tol=0.005).fit(vectorized)
    centroid_spends = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_spend = sorted(
        range(len(centroid_spends)), key=centroid_spends.__getitem__
    )
    segment = F.array_position(F.lit(clusters_by_spend), F.col("prediction")).cast(
        "int"
    )
    return model.transform(vectorized).select(
        *profiles.columns, segment.alias("segment")
    )


def _compute_affinities(clicks: DataFrame) -> DataFrame:
    """Compute each ``viewed`` SKU's affinity to other SKUs from users who clicked both in a row, in either order."""
    click_pairs = Sequences.of(clicks, ["uid"], ["ts", "seq"]).with_next(
        clicks, next_sku=F.col("sku_id")
    )
    symmetric_pairs = click_pairs.filter("sku_id != next_sku").selectExpr(
        "uid", "stack(2, sku_id, next_sku, next_sku, sku_id) AS (viewed, sku_id)"
    )
    pair_counts = symmetric_pairs.groupBy("viewed", "sku_id").agg(
        F.count_distinct("uid").alias("users")
    )
    pair_counts = materialize(pair_counts, "sku-pairs")
    with_totals = pair_counts.join(
        enable_skew_split(
            pair_counts.groupBy("viewed").agg(F.sum("users").alias("around"))
        ),
        "viewed",
    )
    affinity = F.ceil(
        F.col("users") / (F.col("around") + _TRANSITION_SMOOTHING) * _FIXED_POINT_SCALE
    )
    return with_totals.select("viewed", "sku_id", affinity.alias("affinity"))
