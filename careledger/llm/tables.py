"""Readers for the corpus tables: ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations``."""

from pyspark.sql import DataFrame, SparkSession

from careledger.llm.examples import held_out


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, which may be a file or a folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training split of the labels, which excludes the held-out third."""
    return read_corpus_table(spark, data_dir, "labels").filter(~held_out())
