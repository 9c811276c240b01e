import random
from collections import Counter
from datetime import timedelta

import pyarrow as pa
import pytest
from comparison import collect_sorted_rows
from pyspark.sql import functions as F

from tillflow.operators.joins import interval_join


def make_join_input(spark, side: str, rows: list[tuple]):
    table = pa.table(list(zip(*rows)), names=[f"{side}_id", "key", "seconds"])
    return (
        spark.createDataFrame(table)
        .withColumn(f"{side}_time", F.timestamp_seconds("seconds"))
        .drop("seconds")
    )


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
@pytest.mark.parametrize(
    ("lower", "upper", "salts"), [(-1, 2, 1), (2, 3, 3), (0, 0, 2)]
)
def test_interval_join_matches_nested_loop_join(spark, how, lower, upper, salts):
    rng = random.Random(1)
    left, right = (
        [
            (row_id, rng.choice([1, 1, 2, None]), rng.randint(-40, 40))
            for row_id in range(60)
        ]
        for _ in "lr"
    )
    matches = [
        (l_id, r_id, l_key)
        for l_id, l_key, l_ts in left
        for r_id, r_key, r_ts in right
        if l_key is not None and l_key == r_key and lower <= r_ts - l_ts <= upper
    ]
    expected = list(matches)
    if how in ("left", "full"):
        expected += [
            (l_id, None, key)
            for l_id, key, _ in left
            if l_id not in {pair[0] for pair in matches}
        ]
    if how in ("right", "full"):
        expected += [
            (None, r_id, key)
            for r_id, key, _ in right
            if r_id not in {pair[1] for pair in matches}
        ]

    bounds = timedelta(seconds=lower), timedelta(seconds=upper)
    input_dfs = make_join_input(spark, "left", left), make_join_input(
        spark, "right", right
    )
    joined_df = interval_join(
        *input_dfs, ["key"], ("left_time", "right_time"), bounds, how, salts
    )
    assert matches
    assert Counter(
        collect_sorted_rows(joined_df.select("left_id", "right_id", "key"))
    ) == Counter(expected)


def test_interval_join_rejects_unsupported_join_type(spark):
    df = spark.range(1)
    with pytest.raises(ValueError, match="cross"):
        interval_join(df, df, ["id"], ("a", "b"), (timedelta(0), timedelta(0)), "cross")
