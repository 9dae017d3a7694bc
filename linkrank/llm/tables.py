"""Reading input tables, and staging results between the steps of an operator."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.session import new_output_dir
from linkrank.sources.files import remove_tree


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers, wherever it was started."""
    package = Path(__file__).resolve().parents[1]
    sc = spark.sparkContext
    if f"{package.name}.zip" not in sc._python_includes:
        base = Path(tempfile.mkdtemp()) / package.name
        sc.addPyFile(shutil.make_archive(str(base), "zip", package.parent, package.name))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Stages:
    """Parquet tables below the shared folder that cut an operator's lineage.

    A staged table survives lost executors and is computed once however
    often it is read.  ``drop`` deletes tables that this object wrote.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._root = new_output_dir(spark, name)
        self._made: dict[str, DataFrame] = {}

    def write(self, df: DataFrame, step: str) -> DataFrame:
        path = f"{self._root}/{step}"
        df.write.parquet(path)
        self._made[step] = self._spark.read.schema(df.schema).parquet(path)
        return self._made[step]

    def drop(self, *steps: str) -> None:
        for step in steps:
            del self._made[step]
            remove_tree(self._spark, f"{self._root}/{step}")


def text_or_empty(text: str = "text"):
    return F.coalesce(F.col(text), F.lit(""))
