"""Validate raw app logs, repair the new-device flag and split the logs by type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.documents import (
    VARIANT_MAP_SCHEMA,
    evaluate_once,
    parse_json_object,
    variant_to_string_with_fraction,
    string_struct_schema,
    cast_fields,
)
from tillflow.functions.numbers import parse_integer
from tillflow.schemas import APP_LOG, DISPLAYS, PAGE_LOG

_COMMON_FIELDS = ["mid", "uid", "vc", "ch", "ar", "is_new"]
_PAGE_FIELDS = ["page_id", "last_page_id", "item", "item_type", "during_time"]
_LOG_SCHEMA = (
    "struct<common:struct<mid:string, uid:string, vc:string, ch:string, ar:string, is_new:variant>,"
    f" page:{string_struct_schema(_PAGE_FIELDS)}, displays:{DISPLAYS.simpleString()}, start:string, ts:variant>"
)


def validate_logs(raw_logs: DataFrame) -> DataFrame:
    """Parse each line into the page columns, its ``log_kind`` and a rejection ``reason``, which is null if valid.

    ``sent`` holds the full parsed payload. Numbers with a fraction or an exponent are not accepted as integers,
    whether quoted or not.
    """
    parsed = raw_logs.select(
        *APP_LOG.names,
        evaluate_once(parse_json_object(F.col("log_line"), "variant")).alias("sent"),
    )
    parsed = parsed.withColumn(
        "log", evaluate_once(F.col("sent").try_cast(_LOG_SCHEMA))
    )
    log = F.col("log")
    ts = parse_integer(variant_to_string_with_fraction(log["ts"]))
    reason = (
        F.when(log.isNull(), "not_json")
        .when(log["common"]["mid"].isNull(), "no_device")
        .when(ts.isNull(), "no_time")
        .when(log["start"].isNull() & log["page"].isNull(), "no_page")
    )
    return parsed.select(
        *APP_LOG.names,
        reason.alias("reason"),
        F.when(log["start"].isNull(), "page").otherwise("start").alias("log_kind"),
        *cast_fields(
            log["common"],
            (PAGE_LOG[name] for name in _COMMON_FIELDS if name != "is_new"),
        ),
        variant_to_string_with_fraction(log["common"]["is_new"]).alias("is_new"),
        *cast_fields(log["page"], (PAGE_LOG[name] for name in _PAGE_FIELDS)),
        log["displays"].alias("displays"),
        ts.alias("ts"),
        "sent",
    )


def filter_clean_logs(validated: DataFrame) -> DataFrame:
    """Return the logs that passed validation."""
    return validated.filter(F.isnull("reason")).drop("reason")


def filter_dirty_logs(validated: DataFrame) -> DataFrame:
    """Return the rejected lines unchanged, with their rejection reason, so they can be fixed and replayed."""
    return validated.filter(F.isnotnull("reason")).select(*APP_LOG.names, "reason")


def clear_clean_raw_text(validated: DataFrame) -> DataFrame:
    """Set ``log_line`` to null for clean logs, since the raw text accounts for most of a row's size."""
    return validated.withColumn(
        "log_line", F.when(F.isnotnull("reason"), F.col("log_line"))
    )


def to_storage_format(validated: DataFrame) -> DataFrame:
    """Prepare validated logs for storage, keeping the typed columns and the raw text of dirty logs only."""
    return clear_clean_raw_text(validated).drop("sent")


def prefilter_new_device_claims(raw_logs: DataFrame) -> DataFrame:
    """Keep raw lines that may contain a new-device claim, literal or Unicode-escaped, to avoid parsing the rest."""
    return raw_logs.filter(
        F.col("log_line").rlike(r'"is_new"\s*:\s*"?1')
        | F.col("log_line").contains(r"\u00")
    )


def filter_new_device_claims(logs: DataFrame) -> DataFrame:
    """Return the logs in which a device reports itself as new. Reinstalling the app sets the flag again."""
    return logs.filter(F.col("is_new") == "1")


def repair_new_flag(
    logs: DataFrame, first_claims: DataFrame | None = None
) -> DataFrame:
    """Keep ``is_new`` '1' only on each device's first claim, preserving the original value in ``claimed_new``.

    ``first_claims`` holds the ``seq`` of those claims; streaming jobs supply it from their state. Only claims
    are joined, and the join key ``seq`` is unique, so a high-volume device does not cause skew.
    """
    logs = logs.withColumn("claimed_new", F.col("is_new"))
    claims = filter_new_device_claims(logs)
    non_claims = logs.filter(~F.col("is_new").eqNullSafe("1"))
    if first_claims is None:
        first_claims = claims.groupBy("mid").agg(F.min("seq").alias("seq"))
    flagged = claims.drop("is_new").join(
        first_claims.select("seq", F.lit("1").alias("is_new")), "seq", "left"
    )
    return non_claims.unionByName(flagged.fillna("0", ["is_new"]))


def extract_start_logs(repaired: DataFrame) -> DataFrame:
    """Extract app launch events. ``record`` holds the full log, including unknown fields."""
    starts = repaired.filter(F.col("log_kind") == "start")
    return starts.select(
        "seq", "received_at", *_COMMON_FIELDS, "ts", _build_full_record()
    )


def extract_page_logs(repaired: DataFrame) -> DataFrame:
    """Extract page views as typed page columns. ``record`` holds the full log, including unknown fields."""
    return repaired.filter(F.col("log_kind") == "page").select(
        *PAGE_LOG.names, _build_full_record()
    )


def extract_display_logs(pages: DataFrame) -> DataFrame:
    """Explode ``displays`` into one row per impression, with its 1-based position and the page's device and time."""
    context_columns = ["seq", "received_at", "mid", "ts", "is_new", "page_id"]
    impressions = pages.select(
        *context_columns, F.posexplode("displays").alias("index", "display")
    )
    return impressions.select(
        *context_columns,
        (F.col("index") + 1).alias("pos"),
        "display.item",
        "display.item_type",
    )


def _build_full_record() -> Column:
    """Return the original payload with ``common.is_new`` replaced by its repaired value."""

    def replace_new_flag(common: Column) -> Column:
        other_fields = F.map_filter(
            common.cast(VARIANT_MAP_SCHEMA), lambda name, _: name != "is_new"
        )
        flag = F.create_map(F.lit("is_new"), F.col("is_new").cast("variant"))
        return F.to_variant_object(F.map_concat(other_fields, flag))

    payload = F.col("sent")
    fields = F.transform_values(
        payload.cast(VARIANT_MAP_SCHEMA),
        lambda name, value: F.when(name == "common", replace_new_flag(value)).otherwise(
            value
        ),
    )
    was_repaired = F.col("is_new") != F.col("claimed_new")
    return (
        F.when(was_repaired, F.to_variant_object(fields))
        .otherwise(payload)
        .alias("record")
    )
