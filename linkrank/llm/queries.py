"""Each operator applied to a whole table: functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.contamination import find_passages
from linkrank.llm.licenses import scan_licenses
from linkrank.llm.mixing import mixing_rates
from linkrank.llm.neighbours import nearest_neighbours
from linkrank.llm.near_duplicates import near_duplicate_groups
from linkrank.llm.packing import pack_documents
from linkrank.llm.repeats import remove_repeats
from linkrank.llm.surrogates import replace_entities
from linkrank.llm.tables import table
from linkrank.llm.top_products import top_products
from linkrank.llm.toxicity import fit_toxicity
from linkrank.llm.vectors import clean_vectors
from linkrank.llm.warc import register_warc
from linkrank.session import new_output_dir

TOXIC_AT = 0.7

# Wanted shares of all tokens by what the labels say of a text.
DOMAIN_TARGETS = {"good": 0.90, "poor": 0.09, "toxic": 0.01}

# Surrogates can be linked to the originals only with this key; set your own in production.
SURROGATE_KEY = os.environ.get("SURROGATE_KEY", "corpus-surrogates")


def held_out(key: str = "doc_id"):
    """One third of the ids, never used for training."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, table(spark, data_dir, "labels").where(~held_out()))
    return model.score(docs).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_AT).cast("int").alias("predicted"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep.

    ``group_id`` is the same for all copies and near copies of a text;
    ``is_duplicate`` marks texts other than the group's chosen one, so of
    identical texts with distinct ids all carry the same mark.  A document
    without words has a null group.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    groups = near_duplicate_groups(docs)
    return (
        docs.select("doc_id", F.sha2("text", 256).alias("text_hash"))
        .join(groups, "text_hash", "left")
        .select("doc_id", "group_id", (~F.coalesce("keeper", F.lit(True))).alias("is_duplicate"))
    )


def default_tokenizer() -> str:
    """A BPE tokenizer that lower-cases and drops white space, from the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return pack_documents(docs, default_tokenizer(), by_word=True, with_ids=False)


def labelled_domains(labels: DataFrame) -> DataFrame:
    """(doc_id, domain) of the labelled documents: toxic, poor or good."""
    toxic, quality = F.col("toxic") == 1, F.col("quality") == 1
    domain = F.when(toxic, "toxic").when(quality, "good").otherwise("poor")
    return labels.where("toxic is not null and quality is not null").select("doc_id", domain.alias("domain"))


def mixing_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document should appear to reach the wanted shares of good, poor and toxic text."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labelled = labelled_domains(table(spark, data_dir, "labels"))
    return mixing_rates(docs, labelled, DOMAIN_TARGETS).select("doc_id", "tokens", "shares", "rate")


def private_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with surrogates for personal data and secrets, and how many there are."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_entities(docs, SURROGATE_KEY, count="replaced")


def every_hundredth(key: str = "key"):
    return F.col(key) % 100 == 0


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors found for every hundredth embedding."""
    vectors = clean_vectors(table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    found = nearest_neighbours(vectors, every_hundredth())
    return found.select("query_id", "rank", F.col("key").alias("vec_id"), F.col("distance").alias("score"))


def largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding, on components in 1024ths."""
    vectors = clean_vectors(table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    whole = vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(x * 1024).cast("double")))
    return top_products(whole, every_hundredth()).withColumnRenamed("key", "vec_id")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice or text in the documents, with its place and how much of it is there."""
    return scan_licenses(table(spark, data_dir, "documents"))


LEAST_REVISIT = 1000


def archive_pages(pages: DataFrame, folder: str) -> None:
    """Write (page_id, url, html) as WARC files; equal large payloads are stored once.

    Of pages with the same payload of at least 1000 bytes, the one with the
    largest id is a response and the others refer to it.
    """
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("payload_digest", F.sha1("payload")).withColumn("payload_length", F.octet_length("payload").cast("long"))
    first = rows.where(F.col("payload_length") >= LEAST_REVISIT).groupBy("payload_digest").agg(F.max("page_id").alias("original"))
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("original")) & F.col("original").isNotNull(), F.lit(False))

    def name(key: str):
        return F.concat(F.lit("urn:page:"), F.col(key).cast("string"))

    records = rows.join(first, "payload_digest", "left").select(
        F.coalesce(name("page_id"), F.lit("urn:page:")).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.when(revisit, name("original")).alias("refers_to"),
        "payload_digest",
        "payload_length",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )
    records.write.format("warc").mode("append").save(folder)


def archived_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records of a folder's archives, with size and digest of the payloads as they are stored.

    A revisit has no payload of its own; it is listed as its headers say.
    """

    def page(name: str):
        return F.try_to_number(F.substring_index(name, ":", -1), F.lit("9" * 19)).cast("long")

    def stored(value: Column, header: str):
        return F.when(F.col("record_type") == "revisit", F.col(header)).otherwise(value)

    return spark.read.format("warc").load(folder).select(
        page("record_id").alias("page_id"),
        stored(F.octet_length("payload").cast("long"), "payload_length").alias("payload_bytes"),
        stored(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def warc_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then list what the archives hold."""
    pages = table(spark, data_dir, "pages")
    register_warc(spark)
    folder = new_output_dir(spark, "archives")
    archive_pages(pages, folder)
    return archived_records(spark, folder)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in passages of 400 bytes or more that occur elsewhere, and what stays."""
    return remove_repeats(table(spark, data_dir, "documents"), with_text=False)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which items.

    ``items_sha256`` is the digest of the item ids, sorted as text and joined by commas.
    """
    found = find_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
