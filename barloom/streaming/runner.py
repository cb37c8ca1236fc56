"""Run streaming queries with the ``availableNow`` trigger."""

from pyspark.sql.streaming import DataStreamWriter

from barloom.warehouse import Warehouse


def run_available_now(
    writer: DataStreamWriter, warehouse: Warehouse, checkpoint_name: str
) -> bool:
    """Process all available data, stop the query, and return whether it read any rows.

    The checkpoint is stored in the warehouse under ``checkpoint_name``. After a failure Spark
    replays the unfinished micro-batch, so every sink must be idempotent.
    """
    checkpoint = warehouse.root / "checkpoints" / checkpoint_name
    query = (
        writer.option("checkpointLocation", checkpoint.path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return any(progress["numInputRows"] for progress in query.recentProgress)
