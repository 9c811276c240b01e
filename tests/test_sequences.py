import pyarrow as pa
from comparison import collect_sorted_rows
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillflow.operators.sequences import MIN_SLICE_ROWS_SETTING, Sequences
from tillflow.session import overridden

ROWS = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "cold", None]),
        st.integers(-3, 3),
        st.none() | st.integers(0, 9),
    ),
    min_size=20,
    max_size=80,
)
SCHEMA = pa.schema(
    {"key": pa.string(), "time": pa.int64(), "value": pa.int64(), "seq": pa.int64()}
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(ROWS)
def test_sliced_window_functions_match_unsliced_reference(spark, generated_rows):
    records = [
        dict(zip(SCHEMA.names, (*row, seq))) for seq, row in enumerate(generated_rows)
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))
    with overridden(spark, {MIN_SLICE_ROWS_SETTING: "1"}):
        sequences = Sequences.of(df, ["key"], ["time", "seq"])
    assert sequences.cuts

    expected = {"previous": [], "next": [], "max": [], "number": []}
    for record in records:
        ordered = sorted(
            (r for r in records if r["key"] == record["key"]),
            key=lambda r: (r["time"], r["seq"]),
        )
        position = ordered.index(record)
        preceding = [r["value"] for r in ordered[:position] if r["value"] is not None]
        following = [
            r["value"] for r in ordered[position + 1 :] if r["value"] is not None
        ]
        expected["previous"].append(preceding[-1] if preceding else None)
        expected["next"].append(following[0] if following else None)
        expected["max"].append(max(preceding, default=None))
        expected["number"].append(position + 1)

    results = {
        "previous": sequences.with_previous(df, found=F.col("value")),
        "next": sequences.with_next(df, found=F.col("value")),
        "max": sequences.with_earlier_max(df, found=F.col("value")),
        "number": sequences.with_row_number(df, "found"),
    }
    for name, result_df in results.items():
        assert collect_sorted_rows(result_df.select("seq", "found")) == list(
            enumerate(expected[name])
        ), name


def test_hot_key_with_identical_timestamps_is_split_across_partitions(spark):
    df = spark.range(400_000).selectExpr(
        "if(id % 4 > 0, -1, id) AS key", "0L AS time", "id AS seq"
    )
    with overridden(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        with_next_df = Sequences.of(df, ["key"], ["time", "seq"]).with_next(
            df, next_seq=F.col("seq")
        )
        partition_stats = (
            with_next_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.count("next_seq"))
            .collect()
        )
    assert max(partition[1] for partition in partition_stats) < 400_000 / 6
    assert sum(partition[2] for partition in partition_stats) == 299_999


def test_uniformly_distributed_keys_are_not_sliced(spark):
    df = spark.range(400_000).selectExpr("id % 1000 AS key", "id AS seq")
    assert not Sequences.of(df, ["key"], ["seq"]).cuts
