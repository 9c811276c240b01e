"""Mix data sources using weights that vary during training, with only Spark SQL functions.

Training runs from position 0 to position 1. A source's *schedule* lists its weights at evenly spaced positions, with
linear interpolation in between. The full integral gives the source's share of all words, and the integral up to a
position gives its cumulative demand. Each source's documents are queued in a seeded order that repeats every epoch.
A document's position is found by inverting the cumulative demand at its offset in the queue.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.corpus import ASCII_WHITESPACE, staged, text_or_empty


@dataclass(frozen=True)
class Curriculum:
    """A data mixing plan. It holds no text, so it is cheap to inspect before ``arrange`` shuffles the documents.

    ``documents`` has one row per distinct document: ``doc_id``, ``source``, ``size`` in words, the source's
    ``source_size`` and ``target``, and ``positions``, with one entry for each time the document is sampled.
    """

    documents: DataFrame
    seed: int

    def arrange(self, docs: DataFrame) -> DataFrame:
        """Return the sampled ``docs`` in training order, one row per occurrence, range-sorted by ``position``.

        The ``position`` column is added, or overwritten if it already exists.
        """
        keyed_df = docs.select(
            _sampling_hash(self.seed).alias("draw"), F.struct("*").alias("row")
        )
        plan_df = self.documents.filter(F.size("positions") > 0).selectExpr(
            "draw AS planned", "doc_id", "positions"
        )
        join_condition = (F.col("draw") == F.col("planned")) & F.col(
            "row.doc_id"
        ).eqNullSafe(F.col("doc_id"))
        sampled_df = keyed_df.join(plan_df, join_condition).select(
            "row", "draw", F.explode("positions").alias("position")
        )
        sorted_df = sampled_df.orderBy("position", "draw")
        return sorted_df.select(
            F.col("row").withField("position", F.col("position")).alias("row")
        ).select("row.*")


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> Curriculum:
    """Plan a mix of ``budget_share`` times the word count of ``docs``, given one ``(source, weights)`` row per source.

    Each source is capped at ``max_epochs`` times its size, and the excess is redistributed to the others by weight.
    Documents are never split. One that would overshoot its source's target is replaced by shorter ones if they get
    closer, so a source misses its target by at most half a document, and usually by far less.

    A null source is treated like any other. Sources with no schedule or all-zero weights contribute nothing. Texts
    that are null or have no words are never sampled. Duplicate rows all count and are included or excluded together.
    Position ties are broken by the seeded order. Other columns are ignored, and empty input gives an empty plan.
    """
    word_count = F.regexp_count(text_or_empty(), F.lit(f"[^{ASCII_WHITESPACE}]+")).cast(
        "long"
    )
    sizes_df = docs.groupBy(
        "doc_id", "source", _sampling_hash(seed).alias("draw"), word_count.alias("size")
    ).count()
    sizes_df = staged(
        sizes_df.withColumn("words", F.col("size") * F.col("count")), "document-sizes"
    )
    sources_df = sizes_df.groupBy("source").agg(
        F.sum("words").alias("source_size"), F.count("*").alias("source_docs")
    )
    sources_df = staged(
        _with_targets(
            _join_on_source(sources_df, _integrate_schedules(schedules)),
            budget_share,
            max_epochs,
        ),
        "sources",
    )

    def demand_fraction(epoch: Column) -> Column:
        """Return the fraction of the source's target reached at a document's midpoint, or null if ``epoch`` skips it."""
        epoch_start = epoch * F.col("source_size")
        offset = F.when(
            epoch_start + F.col("source_size") <= F.col("target"), F.col("ahead")
        )
        offset = offset.when(epoch_start < F.col("target"), F.col("last_ahead"))
        return F.when(
            F.col("words") > 0,
            F.try_divide(epoch_start + offset + F.col("words") / 2, "target"),
        )

    fractions = F.array_compact(
        F.transform(F.sequence(F.lit(0), F.lit(max_epochs - 1)), demand_fraction)
    )
    positions = F.transform(
        fractions,
        lambda fraction: _position(fraction, F.col("weights"), F.col("areas")),
    )
    columns = [
        "doc_id",
        "source",
        "draw",
        "size",
        "source_size",
        "target",
        positions.alias("positions"),
    ]
    queue_df = staged(
        _with_prefix_sum(
            _join_on_source(sizes_df, sources_df), "ahead", F.col("words")
        ),
        "queues",
    )
    return Curriculum(_with_last_epoch_offset(queue_df).select(*columns), seed)


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources in ``docs``, ordered by code point with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    schedule_array = F.array(
        *(F.lit([float(weight) for weight in weights]) for weights in schedules)
    )
    return (
        docs.select("source")
        .distinct()
        .withColumn("weights", schedule_array[source_index % len(schedules)])
    )


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", F.xxhash64("source"), "text")


def _join_on_source(df: DataFrame, per_source_df: DataFrame) -> DataFrame:
    join_condition = F.col("source").eqNullSafe(F.col("own_source"))
    return df.join(
        per_source_df.withColumnRenamed("source", "own_source"), join_condition, "left"
    ).drop("own_source")


def _with_last_epoch_offset(queue_df: DataFrame) -> DataFrame:
    """Add ``last_ahead``: a document's word offset in its source's final partial epoch, or null if it is excluded.

    That epoch follows the queue up to the document that crosses the target. The remaining ``gap`` is filled either
    by that document or by later documents that fit, whichever gets closer to the target.
    """
    words = F.col("words")
    gap = F.col("gap")
    epoch_size = F.try_mod("target", "source_size")
    remaining = epoch_size - F.col("ahead")
    crosses_target = (remaining > 0) & (remaining < words)
    fits_gap = (remaining <= 0) & (words <= gap)
    gaps_df = queue_df.filter(crosses_target).select(
        "source", remaining.alias("gap"), (words - remaining).alias("overshoot")
    )
    queue_df = _with_prefix_sum(
        _join_on_source(queue_df, staged(gaps_df, "gaps")),
        "filled",
        F.when(fits_gap, words),
    )

    fills_gap = fits_gap & (F.col("filled") + words / 2 < gap)
    fill_error = F.abs(F.max(gap) - F.sum(F.when(fills_gap, words).otherwise(0)))
    decisions_df = queue_df.groupBy("source").agg(
        (fill_error <= F.max("overshoot")).alias("gives_way")
    )
    in_order_offset = F.when(
        (remaining >= words) | (crosses_target & ~F.col("gives_way")), F.col("ahead")
    )
    last_epoch_offset = in_order_offset.when(
        fills_gap & F.col("gives_way"), epoch_size - gap + F.col("filled")
    )
    return _join_on_source(queue_df, staged(decisions_df, "choices")).withColumn(
        "last_ahead", last_epoch_offset
    )


def _with_prefix_sum(docs: DataFrame, output_col: str, amount: Column) -> DataFrame:
    """Add ``output_col``: the sum of ``amount`` over documents with the same source and a smaller ``draw``.

    ``draw`` is uniform, so equal-width ranges split a source of n documents into about sqrt(n) buckets of sqrt(n) rows.
    One running sum spans the buckets and another runs within each, so no window partition holds a whole large source.
    """
    bucket_id = F.shiftright(
        F.shiftright("draw", 32) * F.ceil(F.sqrt("source_docs")), 32
    )
    bucketed_df = docs.withColumns(
        {"slice": F.struct("source", bucket_id.alias("number")), "amount": amount}
    )

    def sum_preceding(partition_col: str, *order_cols: str) -> Column:
        window = (
            Window.partitionBy(partition_col)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum("amount").over(window), F.lit(0))

    totals_df = bucketed_df.groupBy("slice").agg(F.sum("amount").alias("amount"))
    offsets_df = totals_df.select(
        "slice", sum_preceding("slice.source", "slice.number").alias("offset")
    )
    summed_df = bucketed_df.join(offsets_df, "slice").withColumn(
        output_col, F.col("offset") + sum_preceding("slice", "draw", "doc_id")
    )
    return summed_df.drop("slice", "amount", "offset")


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Add ``areas``, the cumulative trapezoidal integral at each knot with unit spacing, and the mean ``weight``."""
    raw_weights = F.col("weights").cast("array<double>")
    weights = F.col("weights")
    is_valid = F.forall(raw_weights, lambda weight: weight.between(0, 1e300)) & (
        F.size(raw_weights) > 0
    )
    knots = F.when(
        is_valid,
        F.when(F.size(raw_weights) == 1, F.concat(raw_weights, raw_weights)).otherwise(
            raw_weights
        ),
    )
    knots = knots.otherwise(
        F.raise_error("A schedule needs at least one weight, and none null or negative")
    )

    def append_area(acc: Column, knot: Column) -> Column:
        return F.array_append(
            acc, F.element_at(acc, -1) + (weights[knot - 1] + weights[knot]) / 2
        )

    num_segments = F.size(weights) - 1
    areas = F.aggregate(
        F.sequence(F.lit(1), num_segments), F.array(F.lit(0.0)), append_area
    )
    integrated_df = schedules.select("source", knots.alias("weights")).withColumn(
        "areas", areas
    )
    return integrated_df.withColumn("weight", F.element_at("areas", -1) / num_segments)


def _with_targets(
    sources_df: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add ``target`` by water-filling: every source gets the same words per unit of weight, up to its cap.

    Sources reach their caps in order of cap / weight. Each candidate level assumes that exactly the preceding
    sources are capped, and the true level is the maximum candidate. The windows hold only one row per source.
    """
    weight = F.coalesce("weight", F.lit(0.0))
    cap = F.when(weight > 0, max_epochs * F.col("source_size")).otherwise(0)
    window = Window.orderBy(F.try_divide(cap, weight), "source")
    all_rows = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    remaining_words = budget_share * F.sum("source_size").over(all_rows) - F.coalesce(
        F.sum(cap).over(preceding_rows), F.lit(0)
    )
    remaining_weight = F.sum(weight).over(all_rows) - F.coalesce(
        F.sum(weight).over(preceding_rows), F.lit(0)
    )
    levels_df = sources_df.withColumn(
        "level", F.try_divide(remaining_words, remaining_weight)
    )
    return levels_df.withColumn(
        "target", F.least(cap, weight * F.max("level").over(all_rows))
    ).drop("level")


def _position(fraction: Column, weights: Column, areas: Column) -> Column:
    """Find where a schedule's integral reaches a positive ``fraction`` of its total by solving a segment's quadratic."""
    target_area = fraction * F.element_at(areas, -1)
    segment = F.size(F.filter(areas, lambda area: area < target_area)) - 1
    remaining_area = target_area - areas[segment]
    start_weight = weights[segment]
    slope = weights[segment + 1] - weights[segment]
    offset = (
        2
        * remaining_area
        / (
            start_weight
            + F.sqrt(
                F.greatest(
                    start_weight * start_weight + 2 * slope * remaining_area, F.lit(0.0)
                )
            )
        )
    )
    return (segment + offset) / (F.size(weights) - 1)
