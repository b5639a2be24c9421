"""Cutting lineage through the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vintagekit.session import shared_dir


def new_folder(spark: SparkSession) -> str:
    """A fresh path below the folder named in ``spark.checkpoint.dir``, with its scheme."""
    root = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return f"{root.rstrip('/')}/vintagekit/llm/{uuid.uuid4().hex}"


def materialized(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet into the shared folder and read it back.

    What follows restarts from the written table if an executor is lost, and the planner
    knows the table's size.
    """
    path = new_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
