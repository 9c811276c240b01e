"""Dimension tables: lookup joins for facts, CDC upserts and SCD Type 2 history.

Lookups do not force a broadcast join. Spark broadcasts a dimension when its measured size allows, and otherwise
shuffles it and splits skewed partitions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.folders import materialize
from tillflow.functions.numbers import try_parse_as, parse_integer
from tillflow.functions.times import parse_date
from tillflow.operators.changes import SNAPSHOT_SEQ, drop_deletes
from tillflow.operators.sequences import Sequences

# Maps each foreign key column to its lookup name. Three of the dimensions are joined through the SKU.
SKU_FOREIGN_KEYS = {"spu_id": "spu", "tm_id": "trademark", "category3_id": "category3"}
DIMENSION_LOOKUPS = {
    "user_id": "user",
    "province_id": "province",
    "sku_id": "sku",
    **SKU_FOREIGN_KEYS,
}


@dataclass(frozen=True)
class Dimensions:
    """The six dimension tables, each with one row per ``id``."""

    users: DataFrame
    provinces: DataFrame
    skus: DataFrame
    spus: DataFrame
    trademarks: DataFrame
    categories: DataFrame


def lookup(
    facts: DataFrame, dimension: DataFrame, join_key: str, on_missing: str = "drop"
) -> DataFrame:
    """Join ``facts`` to ``dimension``, matching the fact's ``join_key`` to the dimension's ``id``.

    Unmatched facts are dropped, or kept with null attributes if ``on_missing="keep"``. In that case
    ``failed_lookups`` distinguishes them from facts that matched a row whose attributes are null.
    """
    dimension = dimension.withColumnRenamed("id", join_key)
    if on_missing == "drop":
        return facts.join(dimension, join_key)
    if on_missing == "keep":
        return facts.join(
            dimension.withColumn(f"found_{join_key}", F.lit(True)), join_key, "left"
        )
    raise ValueError(f"on_missing must be 'drop' or 'keep', not {on_missing!r}")


def failed_lookups() -> Column:
    """Return the comma-separated names of the lookups that found no match under ``on_missing="keep"``."""
    return F.concat_ws(
        ",",
        *(
            F.when(F.isnull(f"found_{key}"), name)
            for key, name in DIMENSION_LOOKUPS.items()
        ),
    )


def age_on(as_of_date: Column, birthday: Column) -> Column:
    """Return the age on ``as_of_date`` in whole 365-day years."""
    return (F.datediff(as_of_date, birthday) / 365).cast("int")


def with_user(
    facts: DataFrame,
    dimensions: Dimensions,
    age_date: date | None,
    on_missing: str = "drop",
) -> DataFrame:
    """Add the user's gender, birthday and age as of ``age_date``, or as of today if it is None."""
    birthday = parse_date(F.col("birthday"))
    users = dimensions.users.select(
        "id",
        F.col("gender").alias("user_gender"),
        birthday.alias("user_birthday"),
        age_on(F.lit(age_date) if age_date else F.current_date(), birthday).alias(
            "user_age"
        ),
    )
    return lookup(facts, users, "user_id", on_missing)


def with_province(
    facts: DataFrame, dimensions: Dimensions, on_missing: str = "drop"
) -> DataFrame:
    """Add the province's name, area code, ISO code and ISO 3166-2 code."""
    provinces = dimensions.provinces.selectExpr(
        "id",
        "name AS province_name",
        "area_code AS province_area_code",
        "iso_code AS province_iso_code",
        "iso_3166_2 AS province_3166_2_code",
    )
    return lookup(facts, provinces, "province_id", on_missing)


def with_product(
    facts: DataFrame, dimensions: Dimensions, on_missing: str = "drop"
) -> DataFrame:
    """Add the SKU, product, brand and category attributes. An existing ``sku_name`` column is preserved."""
    skus = dimensions.skus.withColumnRenamed("price", "sku_price")
    if "sku_name" in facts.columns:
        skus = skus.drop("sku_name")
    facts = lookup(facts, skus, "sku_id", on_missing)
    facts = lookup(facts, dimensions.spus, "spu_id", on_missing)
    facts = lookup(facts, dimensions.trademarks, "tm_id", on_missing)
    return lookup(
        facts,
        dimensions.categories.withColumnRenamed("name", "category3_name"),
        "category3_id",
        on_missing,
    )


def cells_to_typed_rows(
    cells: DataFrame, schema: StructType, *passthrough_columns: str
) -> DataFrame:
    """Convert each string cell to a row of ``schema`` in which only the id and that cell's column are populated."""
    typed_columns = (
        F.when(
            F.col("column_name") == field.name,
            try_parse_as(F.col("cell"), field.dataType),
        ).alias(field.name)
        for field in schema
        if field.name != "id"
    )
    return cells.select(
        parse_integer(F.col("row_key")).alias("id"),
        *typed_columns,
        *passthrough_columns,
    ).filter(F.isnotnull("id"))


def overlaid(snapshot: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the typed rows that ``cells`` upsert into ``snapshot``, with each column's latest non-null value."""
    updates = cells_to_typed_rows(cells, snapshot.schema, "seq")
    versions = (
        snapshot.join(updates, "id", "semi")
        .withColumn("seq", F.lit(SNAPSHOT_SEQ))
        .unionByName(updates)
    )
    value_columns = [name for name in snapshot.columns if name != "id"]
    latest_values = (
        F.max_by(name, F.when(F.isnotnull(name), F.col("seq"))).alias(name)
        for name in value_columns
    )
    return versions.groupBy("id").agg(*latest_values)


def merge_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the rows that typed ``changes`` upsert into ``current``, with each column's latest value.

    Nulls never overwrite a value, and deletes are ignored because historical facts still reference the row.
    Changes at or below a row's ``last_seq`` have already been applied and have no effect.
    """
    value_columns = [name for name in current.columns if name not in ("id", "last_seq")]
    latest_values = (
        F.max(F.when(F.isnotnull(name), F.struct("seq", name))).alias(f"new_{name}")
        for name in value_columns
    )
    updates = (
        drop_deletes(changes)
        .groupBy("id")
        .agg(F.max("seq").alias("seq"), *latest_values)
    )

    def merge_column(name: str) -> Column:
        update = F.col(f"new_{name}")
        is_newer = update["seq"] > F.coalesce("last_seq", F.lit(SNAPSHOT_SEQ))
        return F.when(is_newer, update[name]).otherwise(F.col(name)).alias(name)

    affected_rows = updates.join(current, "id", "left")
    return affected_rows.select(
        "id",
        *map(merge_column, value_columns),
        F.greatest("seq", "last_seq").alias("last_seq"),
    )


def build_scd2_history(
    snapshot: DataFrame, changes: DataFrame, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build the SCD Type 2 history: the numbered versions of each row with their validity periods.

    A new version starts when any of ``tracked_columns`` changes or a deleted row is reinserted. ``valid_from`` is
    null for the snapshot version and ``valid_to`` is null for the current version.
    """
    initial_states = snapshot.select(
        "id",
        *tracked_columns,
        F.lit(SNAPSHOT_SEQ).alias("seq"),
        F.lit(True).alias("alive"),
    )
    is_active = F.col("change_type") != "delete"
    change_states = changes.select(
        "id",
        *(F.when(is_active, F.col(name)).alias(name) for name in tracked_columns),
        "seq",
        is_active.alias("alive"),
        F.col("received_at").alias("valid_from"),
    )
    states = materialize(
        initial_states.unionByName(change_states, allowMissingColumns=True),
        "row-states",
    )
    row_sequences = Sequences.of(states, ["id"], ["seq"])
    state = F.struct("alive", *tracked_columns)
    transitions = row_sequences.with_previous(states, previous=state).filter(
        ~state.eqNullSafe(F.col("previous"))
    )
    periods = row_sequences.with_next(transitions, valid_to=F.col("valid_from")).filter(
        "alive"
    )
    versions = row_sequences.with_row_number(periods, "version_no")
    return versions.select(
        "id",
        F.col("version_no").cast("int"),
        *tracked_columns,
        "valid_from",
        "valid_to",
    )
