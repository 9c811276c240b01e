"""Extract the main text of web pages by removing each site's template (boilerplate).

A site repeats its menus, notices and footers across many pages, regardless of the markup it uses for them. Pages are
parsed once; only their subtree hashes are shuffled and counted, and the template is removed by a column expression.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.corpus import let, staged
from tillflow.llm.html_blocks import parse_page
from tillflow.llm.tasks import configure_workers, split_batches
from tillflow.operators.joins import enable_skew_split

_SUBTREE_ARROW_TYPE = pa.struct(
    [("hash", pa.int64()), ("first", pa.int32()), ("last", pa.int32())]
)
_PAGE_ARROW_TYPE = pa.struct(
    [
        ("blocks", pa.list_(pa.string())),
        ("subtrees", pa.list_(_SUBTREE_ARROW_TYPE)),
        ("is_marked", pa.bool_()),
    ]
)
_PAGE_SCHEMA = "blocks array<string>, subtrees array<struct<hash: long, first: int, last: int>>, is_marked boolean"


def extract_main_text(
    pages: DataFrame,
    *,
    min_pages: int = 3,
    min_share: float = 0.2,
    min_share_in_article: float = 0.8,
) -> DataFrame:
    """Return ``page_id``, ``url``, main ``text`` and ``n_chars`` for each row of ``pages``, from its full ``html``.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    newlines. A subtree is part of the template if it appears in the same position on at least ``min_pages`` and
    ``min_share`` of its host's pages. Where the markup identifies it as article content, the threshold is
    ``min_share_in_article`` instead, so that a passage quoted by many articles is preserved.

    Pages with identical content, including duplicate rows, are counted once. Null or empty HTML yields empty text. A
    page whose URL is null or has no host has no template. Other columns are ignored, and empty input yields an
    empty result.
    """
    configure_workers(pages.sparkSession)
    host = F.lower(
        F.regexp_extract(
            "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)", 1
        )
    )
    raw_pages = pages.select(
        "page_id",
        "url",
        F.nullif(host, F.lit("")).alias("host"),
        F.col("html").cast("binary"),
    )
    schema = f"{raw_pages.drop('html').schema.toDDL()}, {_PAGE_SCHEMA}"
    parsed = staged(raw_pages.mapInArrow(_parse_batches, schema), "parsed-pages")
    templates = detect_site_templates(
        parsed, min_pages, min(min_share, min_share_in_article)
    )

    share_threshold = F.when(F.col("is_marked"), min_share_in_article).otherwise(
        min_share
    )
    template_hashes = F.coalesce(
        F.filter("template", lambda entry: entry["share"] >= share_threshold)["hash"],
        F.array(),
    )
    text = let(
        F.array_intersect("subtrees.hash", template_hashes), _text_without_subtrees
    )
    cleaned = parsed.join(staged(templates, "templates"), "host", "left").select(
        "page_id", "url", text.alias("text")
    )
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def detect_site_templates(
    parsed: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return each ``host`` with its ``template``: the ``hash`` and ``share`` of the subtrees that recur on its pages.

    A template has at most ``1 / min_share`` times as many entries as the host's average page has subtrees.
    """
    page_hashes = parsed.filter(F.isnotnull("host") & (F.size("subtrees") > 0))
    page_hashes = page_hashes.select(
        "host", F.array_distinct("subtrees.hash").alias("hashes")
    ).distinct()
    page_counts = page_hashes.groupBy("host").agg(F.count("*").alias("pages"))
    subtree_counts = (
        page_hashes.select("host", F.explode("hashes").alias("hash"))
        .groupBy("host", "hash")
        .count()
    )
    recurring = subtree_counts.filter(F.col("count") >= min_pages).join(
        enable_skew_split(page_counts), "host"
    )
    recurring = recurring.withColumn("share", F.col("count") / F.col("pages")).filter(
        F.col("share") >= min_share
    )
    return recurring.groupBy("host").agg(
        F.collect_list(F.struct("hash", "share")).alias("template")
    )


def _text_without_subtrees(hashes: Column) -> Column:
    removed_subtrees = F.filter(
        "subtrees", lambda subtree: F.array_contains(hashes, subtree["hash"])
    )
    removed_indices = F.flatten(
        F.transform(
            removed_subtrees,
            lambda subtree: F.sequence(subtree["first"], subtree["last"]),
        )
    )
    retained_indices = F.array_except(
        F.transform("blocks", lambda _, index: index), removed_indices
    )
    return F.concat_ws(
        "\n", F.transform(retained_indices, lambda index: F.col("blocks")[index])
    )


def _parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "html"):
        pages = [
            parse_page((html or b"").decode(errors="replace"))
            for html in batch["html"].to_pylist()
        ]
        passthrough = batch.drop_columns(["html"])
        parsed_columns = pa.array(pages, _PAGE_ARROW_TYPE).flatten()
        yield pa.record_batch(
            [*passthrough.columns, *parsed_columns],
            [*passthrough.schema.names, *_PAGE_ARROW_TYPE.names],
        )
