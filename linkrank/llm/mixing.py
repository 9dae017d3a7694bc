"""Document rates that bring a corpus to target shares of its domains.

A text rarely belongs to one domain alone.  A word classifier, fitted on
labelled texts, gives every document a share in each domain; its tokens then
count towards all domains by these shares.  The rates - how often a document
should appear - solve a least-squares problem: no rate is negative, and the
expected tokens of each domain come as close as possible to the target.

The solver is projected gradient descent starting from "every document
once".  A step changes a document's rate by the domain errors weighted with
its shares, so documents with equal shares (rounded to hundredths) always
have equal rates.  The descent therefore runs over token totals of these
share combinations, and every document's rate follows from its own shares
and the list of steps, without a join.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.tables import Stages

MAX_TRAINING_ROWS = 20_000
BUCKETS = 4096  # word hashes
EVIDENCE = 60  # a text counts as at most so many independent words
MAX_STEPS = 60
CLOSE = 1e-3  # stop when no domain is further from its target than this share of all tokens


def words(text: str | Column) -> Column:
    """The lower-cased words of a text as bucket numbers; none for a null text."""
    found = F.filter(F.split(F.lower(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))), r"\s+"), lambda w: w != "")
    return F.transform(found, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))


def _literal(values: list[float]) -> Column:
    """An array constant; one string that Spark parses once while planning."""
    return F.split(F.lit(" ".join(f"{v:.5g}" for v in values)), " ").cast("array<double>")


def domain_weights(docs: DataFrame, labelled: DataFrame, domains: list[str], text: str, domain: str, max_rows: int, key: str = "doc_id") -> tuple[list[float], list[list[float]]]:
    """Log shares of the domains and, for each, the log frequency of every word bucket.

    The examples are chosen from ids and domains alone, by the id, as by text
    all copies would be chosen together.  These are max_rows small rows, so they
    are sent to the texts, which stay where they are.
    """
    marks = labelled.where(F.col(domain).isin(domains) & F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.min(domain).alias("_domain"))
    chosen = marks.orderBy(F.xxhash64("_key"), "_key").limit(max_rows)
    stages = Stages(docs.sparkSession, "mixing-classifier")
    examples = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_key")
    rows = stages.write(examples.select(F.col("_domain").alias("domain"), words("_text").alias("words")), "rows")
    texts = {r["domain"]: r["n"] for r in rows.groupBy("domain").agg(F.count("*").alias("n")).collect()}
    counts = rows.select("domain", F.explode("words").alias("bucket")).groupBy("domain", "bucket").agg(F.count("*").alias("n"))
    known = {(r["domain"], r["bucket"]): r["n"] for r in counts.collect()}  # BUCKETS x domains at most
    total = sum(texts.values()) + len(domains)
    shares, weights = [], []
    for name in domains:
        size = sum(known.get((name, b), 0) for b in range(BUCKETS)) + BUCKETS
        shares.append(math.log((texts.get(name, 0) + 1) / total))
        weights.append([math.log((known.get((name, b), 0) + 1) / size) for b in range(BUCKETS)])
    return shares, weights


def domain_shares(docs: DataFrame, labelled: DataFrame, domains: list[str], text: str, domain: str, max_rows: int, key: str) -> DataFrame:
    """``docs`` with _tokens (words) and _shares (one per domain, in hundredths)."""
    priors, weights = domain_weights(docs, labelled, domains, text, domain, max_rows, key)
    tables = [_literal(w) for w in weights]
    rows = docs.withColumn("_words", words(text))
    n = F.greatest(F.size("_words"), F.lit(1))
    fields = [f"d{i}" for i in range(len(domains))]
    zero = F.struct(*[F.lit(0.0).alias(f) for f in fields])
    sums = F.aggregate("_words", zero, lambda a, w: F.struct(*[(a[f] + F.get(t, w)).alias(f) for f, t in zip(fields, tables, strict=True)]))
    rows = rows.withColumn("_sums", sums)
    evidence = F.least(n, F.lit(EVIDENCE)) / n
    rows = rows.withColumn("_logs", F.array(*[F.lit(p) + evidence * F.col(f"_sums.{f}") for f, p in zip(fields, priors, strict=True)]))
    rows = rows.withColumn("_odds", F.transform("_logs", lambda x: F.exp(x - F.array_max("_logs"))))
    total = F.aggregate("_odds", F.lit(0.0), lambda a, x: a + x)
    shares = F.transform("_odds", lambda x: F.round(x / total, 2))
    return rows.select(*docs.columns, F.size("_words").cast("long").alias("_tokens"), shares.alias("_shares"))


def _rate(steps: list[list[float]]) -> Column:
    """The rate after these steps, each a correction per domain; never below zero on the way."""
    if not steps:
        return F.lit(1.0)
    flat = F.array(*[F.array(*map(F.lit, s)) for s in steps])

    def step(rate: Column, change: Column) -> Column:
        moves = F.zip_with(change, F.col("_shares"), lambda c, p: c * p)
        return F.greatest(F.lit(0.0), rate - F.aggregate(moves, F.lit(0.0), lambda a, x: a + x))

    return F.aggregate(flat, F.lit(1.0), step)


def mixing_rates(
    docs: DataFrame,
    labelled: DataFrame,
    targets: Mapping[str, float],
    text: str = "text",
    domain: str = "domain",
    max_rows: int = MAX_TRAINING_ROWS,
    key: str = "doc_id",
) -> DataFrame:
    """``docs`` with tokens, shares (in the order of ``targets``) and rate.

    ``labelled`` holds the ids and domains of example documents, of which at
    most ``max_rows`` are used; ``targets`` maps each domain to its wanted share
    of all tokens and is scaled to a sum of one.  Texts that are null or
    empty have no tokens, and the shares of the examples.  A domain that no
    text has a share in keeps its error; the others still reach theirs.  A
    warning tells if that takes more than ``MAX_STEPS`` steps.
    """
    domains = list(targets)
    goal = [targets[d] / sum(targets.values()) for d in domains]
    stages = Stages(docs.sparkSession, "mixing")
    rows = stages.write(domain_shares(docs, labelled, domains, text, domain, max_rows, key), "shares")
    # One row for each combination of hundredths that occurs, whatever the number of documents.
    cells = stages.write(rows.groupBy("_shares").agg(F.sum("_tokens").alias("n")).where("n > 0").coalesce(1), "cells")

    def totals(rate: Column) -> list[float]:
        row = cells.agg(*[F.sum(F.col("n") * rate * F.get("_shares", F.lit(i))) for i in range(len(domains))]).first()
        return [x or 0.0 for x in row]

    before = totals(F.lit(1.0))
    tokens = sum(before)
    steps: list[list[float]] = []
    now = before
    while tokens and len(steps) < MAX_STEPS:
        errors = [n - tokens * g for n, g in zip(now, goal, strict=True)]
        if max(abs(e) for e, b in zip(errors, before, strict=True) if b) <= CLOSE * tokens:
            break
        # Scaled by each domain's size, a full step never overshoots.
        steps.append([e / b if b else 0.0 for e, b in zip(errors, before, strict=True)])
        now = totals(_rate(steps))
    if len(steps) == MAX_STEPS:
        warnings.warn(f"after {MAX_STEPS} steps the domains {domains} have {now} tokens; wanted shares are {goal}", stacklevel=2)
    return rows.select(*docs.columns, F.col("_tokens").alias("tokens"), F.col("_shares").alias("shares"), _rate(steps).alias("rate"))


def repeat_by_rate(rows: DataFrame, rate: str = "rate", seed: int = 17) -> DataFrame:
    """Each row as often as its rate says; the fraction decides by a hash of the row."""
    chance = F.pmod(F.xxhash64(*[c for c in rows.columns if c != rate], F.lit(seed)), F.lit(1_000_000)) / 1_000_000
    copies = F.floor(F.col(rate) + chance).cast("int")
    once = rows.withColumn("_copies", copies).where("_copies > 0")
    return once.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_copies", "_copy")
