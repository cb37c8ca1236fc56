"""Order each ticker's batches across feed deliveries and our own fetches.

The feed numbers its batches but may deliver them late, and its ids are not comparable with those of
our fetches. Batches are therefore ranked by ``epoch`` first and ``batch_id`` second:

- A fetch gets a new epoch, so it outranks everything already ingested.
- A feed batch also gets a new epoch, unless the feed has already delivered the same or a higher id
  for that ticker. It was then created no later than those batches and gets their minimum epoch.

As a result, a ticker's feed batches always apply in id order regardless of interleaved fetches, and
a rank never changes once assigned.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.windows import preceding_frame, cumulative_frame
from barloom.operators.skew import skew_safe_left_join, sequence_bucket
from barloom.schemas import BATCH_KEY

# The epoch of bars that were stored before any batch.
MIN_EPOCH = 0


def with_default_epoch(raw: DataFrame, epoch: int = MIN_EPOCH + 1) -> DataFrame:
    """Add an ``epoch`` column if it is missing."""
    return raw if "epoch" in raw.columns else raw.withColumn("epoch", F.lit(epoch))


def assign_batch_epochs(
    batches: DataFrame, known_batches: DataFrame | None, epoch: int
) -> DataFrame:
    """Assign an epoch to each batch delivered in ``epoch``, given the feed's ``known_batches``.

    The number of batches per ticker is unbounded, so ids are ranked within buckets and only each
    bucket's minimum epoch is propagated to the lower buckets.
    """
    incoming = with_default_epoch(batches.select(*BATCH_KEY), epoch)
    if known_batches is None:
        return incoming.distinct()
    batch_epochs = (
        incoming.unionByName(known_batches.select(incoming.columns))
        .groupBy(*BATCH_KEY)
        .agg(
            F.min("epoch").alias("epoch"),
            (F.max("epoch") == epoch).alias("is_delivered"),
        )
        .withColumn("block", sequence_bucket(batches, "batch_id"))
    )
    higher_buckets_window = preceding_frame(
        Window.partitionBy("ticker").orderBy(F.desc("block"))
    )
    bucket_bounds = (
        batch_epochs.groupBy("ticker", "block")
        .agg(F.min("epoch").alias("bound"))
        .withColumn("bound", F.min("bound").over(higher_buckets_window))
    )
    higher_ids_window = cumulative_frame(
        Window.partitionBy("ticker", "block").orderBy(F.desc("batch_id"))
    )
    return (
        batch_epochs.join(bucket_bounds, ["ticker", "block"])
        .withColumn("epoch", F.least("bound", F.min("epoch").over(higher_ids_window)))
        .filter("is_delivered")
        .select(incoming.columns)
    )


def with_epochs(raw: DataFrame, batch_epochs: DataFrame, epoch: int) -> DataFrame:
    """Add the epochs from :func:`assign_batch_epochs` to raw rows, joining only late-arriving batches."""
    late_batches = batch_epochs.filter(F.col("epoch") < epoch).select(
        *BATCH_KEY, "epoch"
    )
    return skew_safe_left_join(raw, late_batches, BATCH_KEY, spread_by="seq").fillna(
        epoch, "epoch"
    )
