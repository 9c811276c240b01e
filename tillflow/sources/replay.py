"""Replay stored tables to a streaming job in batches, in arrival order."""

from collections.abc import Sequence
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.folders import Folder
from tillflow.operators.lateness import get_event_time
from tillflow.schemas import INPUT_TABLES
from tillflow.sources.shop import ShopReader


class StreamReplayer:
    """Splits tables by arrival time into ``num_batches`` consecutive batches and releases them one at a time.

    All tables use the same time boundaries, chosen to split the first requested table evenly. Stored
    files may be unsorted; a table with a ``seq`` column is still replayed in ``seq`` order unless
    ``by_time`` is set.
    """

    def __init__(self, shop: ShopReader, folder: Folder, num_batches: int):
        self.shop = shop
        self.deliveries = num_batches
        self._due = 0
        self._waiting = folder / "waiting"
        self._landed = ShopReader(shop.spark, (folder / "landed").path)
        self._cut_times: list[int] = []
        self._disorders: dict[str, timedelta] = {}

    def advance(self) -> None:
        """Mark the next batch as due for release."""
        self._due += 1

    def stream(
        self, name: str, columns: Sequence[str] = (), by_time: bool = False
    ) -> DataFrame:
        """Release the table's due batches and return it as a stream, optionally selecting only ``columns``."""
        columns = columns or INPUT_TABLES[name].names
        if not (self._waiting / name).exists():
            df = self.shop.table(name)
            batched_df = df.select(
                *columns, self._delivery(df, by_time).alias("delivery")
            )
            (self._waiting / name).publish(
                batched_df.write.partitionBy("delivery").parquet
            )
        self.land(name)
        return self._landed.stream(name).select(*columns)

    def disorder(self, name: str) -> timedelta:
        """Return the maximum out-of-orderness: how far an event time lags any in the table's earlier batches."""
        if name not in self._disorders:
            df = self.shop.table(name)
            event_time_ms = F.unix_millis(get_event_time(name))
            batched_df = df.filter(event_time_ms.isNotNull()).withColumn(
                "delivery", self._delivery(df, by_time=False)
            )
            time_ranges = sorted(
                batched_df.groupBy("delivery")
                .agg(F.min(event_time_ms), F.max(event_time_ms))
                .collect()
            )
            running_max_times = accumulate(
                (max_time for _, _, max_time in time_ranges), max
            )
            lags = (
                running_max - min_time
                for running_max, (_, min_time, _) in zip(
                    running_max_times, time_ranges[1:]
                )
            )
            self._disorders[name] = timedelta(milliseconds=max([0, *lags]))
        return self._disorders[name]

    def land(self, name: str) -> None:
        """Move a table's due batches from the staging directory to the landing directory that its streams read."""
        staging_dir = self._waiting / name
        landing_dir = self._landed.location(name).create()
        for partition in staging_dir.names():
            if int(partition.removeprefix("delivery=")) < self._due:
                (staging_dir / partition).move_to(landing_dir / partition)

    def _delivery(self, df: DataFrame, by_time: bool) -> Column:
        sort_key = F.unix_micros("received_at")
        if not self._cut_times:
            quantiles = [index / self.deliveries for index in range(1, self.deliveries)]
            self._cut_times = (
                df.agg(F.percentile_approx(sort_key, quantiles, 1000)).first()[0] or []
            )
        boundaries = self._cut_times
        if boundaries and "seq" in df.columns and not by_time:
            boundaries = df.agg(
                *(
                    F.max(F.when(sort_key <= cutoff_time, F.col("seq")))
                    for cutoff_time in boundaries
                )
            ).first()
            sort_key = F.col("seq")
        return sum(
            (F.when(sort_key <= boundary, 0).otherwise(1) for boundary in boundaries),
            F.lit(0),
        )
