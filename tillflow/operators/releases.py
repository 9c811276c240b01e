"""Find the earliest time at which all of an order line's dimension rows exist, and their values as of that time.

Lines and dimension versions are unioned into one timeline per dimension row, so the cost scales with the sum of
their row counts, even for a hot SKU that is updated often. Times are arrival times in epoch microseconds.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.folders import materialize
from tillflow.functions.times import parse_date
from tillflow.operators.dimensions import age_on
from tillflow.operators.joins import enable_skew_split
from tillflow.operators.sequences import Sequences
from tillflow.operators.windows import union_all

# Map each foreign key column to the dimension it references.
_BUYER_FOREIGN_KEYS = {"user_id": "users", "province_id": "provinces"}
_SKU_FOREIGN_KEY = {"sku_id": "skus"}
_SKU_PARENT_FOREIGN_KEYS = {
    "spu_id": "spus",
    "tm_id": "trademarks",
    "category3_id": "categories",
}
# Maps each output attribute to its source (dimension, column).
_DIMENSION_ATTRIBUTES = {
    "user_gender": ("users", "gender"),
    "user_birthday": ("users", "birthday"),
    "province_name": ("provinces", "name"),
    "spu_name": ("spus", "spu_name"),
    "tm_name": ("trademarks", "tm_name"),
    "category3_name": ("categories", "name"),
}
_TRACKED_COLUMNS = sorted(
    {
        *_SKU_PARENT_FOREIGN_KEYS,
        *(column for _, column in _DIMENSION_ATTRIBUTES.values()),
    }
)
_DIMENSION_ROW_KEY = ["dimension", "id"]
_LOOKUP_REQUEST_COLUMNS = [*_BUYER_FOREIGN_KEYS, *_SKU_FOREIGN_KEY, "arrived_at"]


def add_release_time(lines: DataFrame, upserts: DataFrame) -> DataFrame:
    """Add ``released_at``, the earliest time at or after ``arrived_at`` when all six dimension lookups succeed.

    Also adds the buyer's age and the ``_DIMENSION_ATTRIBUTES`` as of that time. All are null for unreleased lines.
    ``upserts`` holds the values written to each ``dimension`` and ``id`` at time ``at``; the highest ``seq`` wins.
    """
    requests = lines.select(*_LOOKUP_REQUEST_COLUMNS).distinct()
    direct_versions = _build_dimension_versions(
        upserts, _explode_foreign_keys(requests, _BUYER_FOREIGN_KEYS | _SKU_FOREIGN_KEY)
    )
    sku_versions = direct_versions.filter(F.col("dimension") == "skus").select(
        *_DIMENSION_ROW_KEY, "at", "until", "state.*"
    )
    versions = direct_versions.unionByName(
        _build_dimension_versions(
            upserts,
            _explode_foreign_keys(
                sku_versions.select(*_SKU_PARENT_FOREIGN_KEYS), _SKU_PARENT_FOREIGN_KEYS
            ),
        )
    )

    valid_sku_versions = _defer_until_keys_exist(
        sku_versions, versions, _SKU_PARENT_FOREIGN_KEYS
    ).filter("at < until")
    sku_intervals = valid_sku_versions.select(
        *_DIMENSION_ROW_KEY,
        F.col("until").alias("at"),
        F.struct("at", *_SKU_PARENT_FOREIGN_KEYS).alias("state"),
    )
    deferred_requests = _defer_until_keys_exist(
        requests.withColumn("at", F.unix_micros("arrived_at")),
        versions,
        _BUYER_FOREIGN_KEYS,
    )
    timeline, sequences = _build_timeline(
        sku_intervals, _explode_foreign_keys(deferred_requests, _SKU_FOREIGN_KEY)
    )
    release_times = sequences.with_next(timeline, state=F.col("state")).filter(
        "turn = 1 AND state IS NOT NULL"
    )
    parent_key_columns = (f"state.{key}" for key in _SKU_PARENT_FOREIGN_KEYS)
    release_times = release_times.select(
        *_LOOKUP_REQUEST_COLUMNS,
        F.greatest("at", "state.at").alias("at"),
        *parent_key_columns,
    )

    timeline, sequences = _build_timeline(
        versions,
        _explode_foreign_keys(
            release_times, _BUYER_FOREIGN_KEYS | _SKU_PARENT_FOREIGN_KEYS
        ),
    )
    lookup_results = sequences.with_previous(timeline, state=F.col("state")).filter(
        "turn = 1"
    )
    attributes = (
        F.max(F.when(F.col("dimension") == dimension, F.col("state")[column])).alias(
            name
        )
        for name, (dimension, column) in _DIMENSION_ATTRIBUTES.items()
    )
    released = lookup_results.groupBy(
        *_LOOKUP_REQUEST_COLUMNS, F.timestamp_micros("at").alias("released_at")
    ).agg(*attributes)
    age = age_on(F.to_date("released_at"), parse_date(F.col("user_birthday")))
    return lines.join(
        enable_skew_split(released), _LOOKUP_REQUEST_COLUMNS, "left"
    ).withColumn("user_age", age)


def _explode_foreign_keys(df: DataFrame, foreign_keys: Mapping[str, str]) -> DataFrame:
    """Explode each row into one row per foreign key, with the ``dimension`` and ``id`` it references."""
    references = (
        F.struct(F.lit(name).alias("dimension"), F.col(key).alias("id"))
        for key, name in foreign_keys.items()
    )
    return df.select("*", F.inline(F.array(*references)))


def _build_dimension_versions(
    upserts: DataFrame, required_keys: DataFrame
) -> DataFrame:
    """Build the version history of the rows in ``required_keys``. Each ``state`` is valid over [``at``, ``until``)."""
    latest_values = (
        F.max(F.when(F.isnotnull(name), F.struct("seq", name))).alias(name)
        for name in _TRACKED_COLUMNS
    )
    changes = materialize(
        upserts.join(required_keys, _DIMENSION_ROW_KEY, "semi")
        .groupBy(*_DIMENSION_ROW_KEY, "at")
        .agg(*latest_values),
        "dimension-steps",
    )
    sequences = Sequences.of(changes, _DIMENSION_ROW_KEY, ["at"])
    changes = sequences.with_earlier_max(
        changes, **{f"earlier_{name}": F.col(name) for name in _TRACKED_COLUMNS}
    )
    state = F.struct(
        *(
            F.greatest(name, f"earlier_{name}")[name].alias(name)
            for name in _TRACKED_COLUMNS
        )
    )
    versions = sequences.with_next(
        changes.select(*_DIMENSION_ROW_KEY, "at", state.alias("state")),
        until=F.col("at"),
    )
    return materialize(
        versions.withColumn("until", F.coalesce("until", F.lit(2**63 - 1))),
        "dimension-versions",
    )


def _defer_until_keys_exist(
    df: DataFrame, versions: DataFrame, foreign_keys: Mapping[str, str]
) -> DataFrame:
    """Keep rows whose ``foreign_keys`` all resolve, deferring ``at`` until every referenced row exists."""
    for key, dimension in foreign_keys.items():
        dimension_versions = versions.filter(F.col("dimension") == dimension)
        first_seen = enable_skew_split(
            dimension_versions.groupBy(F.col("id").alias(key)).agg(
                F.min("at").alias("born")
            )
        )
        df = (
            df.join(first_seen, key)
            .withColumn("at", F.greatest("at", "born"))
            .drop("born")
        )
    return df


def _build_timeline(
    states: DataFrame, requests: DataFrame
) -> tuple[DataFrame, Sequences]:
    """Union states and lookup requests into one timeline. States sort first on equal timestamps."""
    merged = union_all(
        [states.withColumn("turn", F.lit(0)), requests.withColumn("turn", F.lit(1))]
    )
    timeline = materialize(merged, "dimension-timeline")
    return timeline, Sequences.of(timeline, _DIMENSION_ROW_KEY, ["at", "turn"])
