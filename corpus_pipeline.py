"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, data_dir) and returns a DataFrame; ``run``
writes each result as Parquet and hands it to the next stage.  All but the
last return the columns of ``docs``, so stages can be left out or run alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.mixing import mixing_rates, repeat_by_rate
from linkrank.llm.near_duplicates import near_duplicate_groups
from linkrank.llm.packing import pack_documents
from linkrank.llm.queries import (
    DOMAIN_TARGETS,
    SURROGATE_KEY,
    TOXIC_AT,
    default_tokenizer,
    held_out,
    labelled_domains,
)
from linkrank.llm.surrogates import replace_entities
from linkrank.llm.tables import Stages, table
from linkrank.llm.toxicity import fit_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that score as toxic."""
    model = fit_toxicity(docs, table(spark, data_dir, "labels").where(~held_out()))
    return model.score(docs, score="_toxicity").where(F.col("_toxicity") < TOXIC_AT).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of copies and near copies; texts without words all stay."""
    keepers = near_duplicate_groups(docs).where("keeper").select(F.col("text_hash").alias("_hash"), F.lit(True).alias("_keeper"))
    hashed = docs.withColumn("_hash", F.sha2("text", 256))
    worded = F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    # Of identical texts the smallest id stays; the rank is taken before the shuffle too.
    first = Window.partitionBy("_hash").orderBy(F.col("doc_id").asc_nulls_last())
    single = hashed.where(worded).withColumn("_place", F.row_number().over(first)).where("_place = 1")
    return single.join(keepers, "_hash").select(*docs.columns).unionByName(docs.where(~worded))


def replace_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Personal data and secrets replaced by surrogates."""
    replaced = replace_entities(docs, SURROGATE_KEY)
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else replaced


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that good, poor and toxic text reach their wanted shares."""
    labelled = labelled_domains(table(spark, data_dir, "labels"))
    rated = mixing_rates(docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text"), labelled, DOMAIN_TARGETS)
    return repeat_by_rate(rated.select("row", "rate")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces with their places in sequences of 2048 tokens."""
    return pack_documents(docs.select("doc_id", "text"), default_tokenizer(), by_word=True, with_ids=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("private data", replace_private_data),
    ("mixing", mix_to_targets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    written = Stages(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = written.write(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
