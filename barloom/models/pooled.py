"""A single market-wide random forest, trained across the cluster with MLlib."""

from collections.abc import Sequence
from math import ceil

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.features import TARGET_COLUMN, input_columns
from barloom.settings import N_TREES, SEED

# Each additional tree level costs another, slower pass over all rows.
MAX_DEPTH = 6

# MLlib caches about 600 bytes per row, and each task reads its entire partition on every pass.
ROWS_PER_PARTITION = 125_000
MIN_PARTITIONS = 16


def fit_forest(
    train_df: DataFrame, max_depth: int = MAX_DEPTH, n_partitions: int | None = None
) -> PipelineModel:
    """Train on all tickers' rows. The ticker is not a feature, so the model can score any ticker.

    MLlib samples by partition and row position, so ``n_partitions`` affects the model just as the
    seed does. By default it is derived from the row count alone, which keeps tasks small and makes
    the forest reproducible on any cluster.
    """
    if n_partitions is None:
        n_partitions = max(MIN_PARTITIONS, ceil(train_df.count() / ROWS_PER_PARTITION))
    partitioned_df = train_df.repartition(n_partitions, "ticker").sortWithinPartitions(
        "ticker", "date"
    )
    assembler = VectorAssembler(inputCols=input_columns(train_df), outputCol="features")
    classifier = RandomForestClassifier(
        labelCol=TARGET_COLUMN,
        predictionCol="",
        numTrees=N_TREES,
        maxDepth=max_depth,
        seed=SEED,
    )
    # Declaring both classes saves a pass, and keeps two probabilities if only one class occurs.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    # Persist because MLlib runs several queries on its input, and each would repeat the shuffle.
    partitioned_df.persist(StorageLevel.DISK_ONLY)
    try:
        return Pipeline(stages=[assembler, classifier]).fit(
            partitioned_df.withMetadata(TARGET_COLUMN, label_metadata)
        )
    finally:
        partitioned_df.unpersist()


def score_with_model(
    model: PipelineModel, df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``ticker``, ``date``, ``keep`` and the probability of a price rise as ``prediction``."""
    up_probability = vector_to_array(F.col("probability"))[1].alias("prediction")
    return model.transform(df).select("ticker", "date", *keep, up_probability)
