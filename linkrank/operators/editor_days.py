"""How many people edited in any period, from one small summary a day.

A summary is a HyperLogLog sketch of the day's editors.  Sketches of several
days, and several of one day, merge without counting anyone twice, so new or
late revisions are added by writing their own sketches; nothing is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.revisions import valid_revisions

# 2**14 registers: a standard error of about 0.8%.
REGISTERS = 14


def add_editor_days(revisions: DataFrame, table: str) -> None:
    """Add the sketches (day, editors) of these revisions to the table, also more than once."""
    edits = valid_revisions(revisions).where("editor is not null")
    days = edits.groupBy(F.to_date("ts").alias("day")).agg(F.hll_sketch_agg("editor", F.lit(REGISTERS)).alias("editors"))
    days.repartitionByRange("day").write.mode("append").parquet(table)


def editors_in_periods(spark: SparkSession, table: str, periods: DataFrame) -> DataFrame:
    """(first_day, last_day, n_editors) for periods (first_day, last_day), both days included."""
    days = periods.select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    found = days.join(spark.read.parquet(table), "day").groupBy("first_day", "last_day").agg(F.hll_union_agg("editors").alias("editors"))
    return periods.join(found, ["first_day", "last_day"], "left").select(
        "first_day", "last_day", F.coalesce(F.hll_sketch_estimate("editors"), F.lit(0)).alias("n_editors")
    )
