"""DataFrame helpers shared by the operators."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.sources.files import Folder
from gridloom.sources.literals import empty_table

logger = logging.getLogger(__name__)

SMALL_TABLE_BYTES = 32 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet input table. A small single-file table is repartitioned so that it uses all cores."""
    path = f"{folder}/{name}.parquet"
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    is_small = (
        len(df.inputFiles()) == 1 and Folder(spark, path).size() < SMALL_TABLE_BYTES
    )
    return df.repartition(parallelism) if is_small else df


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels table. An unlabelled corpus returns an empty table, so nothing is learned from it."""
    if Folder(spark, f"{folder}/labels.parquet").exists():
        return read_table(spark, folder, "labels")
    logger.warning("%s has no labels to learn from", folder)
    return empty_table(spark, "doc_id bigint, quality int, toxic int")


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def passthrough_struct(df: DataFrame, output_columns: Collection[str]) -> Column:
    """Pack the input columns into a ``row`` struct to avoid name collisions with intermediate columns.

    Columns that share a name with one of the operator's ``output_columns`` are excluded.
    """
    names = [name for name in df.columns if name.lower() not in output_columns]
    return F.struct(*(F.col(f"`{name.replace('`', '``')}`") for name in names)).alias(
        "row"
    )


def broadcast_model[T](spark: SparkSession, model: T) -> Callable[[], T]:
    """Broadcast an object of bounded size and return a getter for the Python worker's local copy.

    Each worker reuses its copy across tasks, including any state the object has cached.
    """
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(model)})

    def get_model() -> T:
        if "pickled" in broadcast.value:
            broadcast.value["model"] = cloudpickle.loads(broadcast.value.pop("pickled"))
        return broadcast.value["model"]

    return get_model
