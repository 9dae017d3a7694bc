"""Toxicity scores from gradient-boosted trees over dense text features.

Every text is reduced to a few rates: how dense insults and hostile words
are, how often an insult stands near "you", how much is in capitals, how
much is punctuation, and how many words hide an insult behind digits or
symbols.  The lists of insults are English.  For all other languages, and for
insults that the lists lack, one part of the labelled rows teaches which words
and word beginnings are much more frequent in toxic texts than in others.
Boosted trees are fitted on a second part and an isotonic curve, fitted on the
rest, turns their output into a probability.

The feature step is one vectorised Python pass over the text; training runs
on a bounded sample of labelled rows (``MAX_TRAINING_ROWS``), scoring covers
every row where it lies, without a shuffle.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType

from linkrank.llm.tables import Stages

# Most labelled rows the model is fitted on; chosen by a hash of the id.
MAX_TRAINING_ROWS = 20_000

INSULTS = frozenset(
    """arrogant ass asshole bastard bitch bonehead brainless bullshit buffoon clown coward creep cretin
    crap cunt degenerate despicable dickhead dimwit dirtbag disgrace disgusting douche dumb dumbass
    dummy dunce failure fatso filth filthy fool foolish freak garbage halfwit hideous hypocrite idiot
    idiotic ignorant imbecile incompetent inferior jackass jerk lame lazy liar loser lowlife lunatic
    maggot miserable moron moronic motherfucker nitwit numbskull parasite pathetic pervert pig
    prick psycho punk rat repulsive retard retarded revolting rotten scum scumbag shameful shit
    shithead sick sicko simpleton slob slut snake sucker stupid thug traitor trash troll twit ugly
    useless vermin vile weasel weirdo whore wimp worthless wretch""".split()
)
HOSTILE = frozenset(
    """annihilate choke despise destroy exterminate fuck fucking hang hate hated hurt kill punch shoot
    slap smash stab strangle suffer threaten""".split()
)
SECOND_PERSON = frozenset("you your yours yourself yourselves youre you're u ur ya thou thee".split())

# Digits and symbols that stand in for letters in disguised words.
DISGUISE = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})
NEAR = 5

# A word or beginning is learned from so many toxic texts at least, and if it is so many times as frequent there.
LEAST_TOXIC = 4
LEAST_RATIO = 8
BEGINNING = 5

FEATURES = (
    "insult_rate", "insult_count", "insult_kinds", "hostile_rate", "near_you_rate", "near_you_count",
    "capital_letters", "capital_words", "exclamations", "punctuation", "disguised_rate", "disguised_count",
    "length", "learned_rate", "learned_count", "learned_kinds", "learned_evidence",
)


def terms(core: str) -> list[str]:
    """A word and, marked by a hyphen, its beginning."""
    return [core, core[:BEGINNING] + "-"] if len(core) > BEGINNING else [core]


def word_traits(token: str, learned: Mapping[str, float]) -> tuple[bool, bool, bool, bool, int, int, int, int, float]:
    """(insult, hostile, second person, disguised insult, capitals, letters, marks, exclamation marks, learned evidence)."""
    core = token.strip(string.punctuation).lower()
    evidence = max(learned.get(term, 0.0) for term in terms(core))
    insult, hostile, person = core in INSULTS, core in HOSTILE, core in SECOND_PERSON
    disguised = False
    if not insult and not core.isalpha() and len(token) <= 40:
        plain = token.strip(".,;:?\"'()").lower().translate(DISGUISE)
        joined = "".join(c for c in plain if c.isalpha())
        disguised = joined in INSULTS and core != joined
    capitals = sum(map(str.isupper, token))
    letters = sum(map(str.isalpha, token))
    marks = len(token) - sum(map(str.isalnum, token))
    return insult, hostile, person, disguised, capitals, letters, marks, token.count("!"), evidence


def text_features(text: str | None, known: dict, learned: Mapping[str, float]) -> list[float]:
    """The values named in FEATURES; ``known`` remembers the traits of words seen before."""
    tokens = (text or "").split()
    n = max(1, len(tokens))
    insults = hostile = disguised = capitals = letters = marks = shouts = loud = kinds = 0
    taught = taught_kinds = 0
    evidence = 0.0
    for token, count in Counter(tokens).items():
        traits = known.get(token)
        if traits is None:
            traits = word_traits(token, learned)
            if len(token) <= 40:
                if len(known) > 200_000:
                    known.clear()
                known[token] = traits
        bad, angry, _, hidden, upper, alpha, mark, shout, told = traits
        if bad or hidden:
            insults += count
            kinds += 1
            disguised += hidden * count
        if told:
            taught += count
            taught_kinds += 1
            evidence += told
        hostile += angry * count
        capitals += upper * count
        letters += alpha * count
        marks += mark * count
        shouts += shout * count
        loud += count if upper > 1 and upper == alpha else 0
    near = 0
    if insults:
        traits = [known.get(t) or word_traits(t, learned) for t in tokens]
        last_you, waiting = -NEAR - 1, []
        for i, t in enumerate(traits):
            if t[2]:
                near += sum(i - j <= NEAR for j in waiting)
                waiting, last_you = [], i
            elif t[0] or t[3]:
                if i - last_you <= NEAR:
                    near += 1
                else:
                    waiting = [j for j in waiting if i - j < NEAR] + [i]
    log = math.log1p
    return [
        1000 * insults / n, log(insults), float(kinds), 1000 * hostile / n, 1000 * near / n, log(near),
        capitals / max(1, letters), loud / n, shouts / n, marks / n, 1000 * disguised / n, log(disguised),
        log(len(tokens)), 1000 * taught / n, log(taught), float(taught_kinds), evidence,
    ]


def features_of(text: str, learned: Mapping[str, float]) -> Column:
    @F.pandas_udf(ArrayType(DoubleType()))
    def features(texts: pd.Series) -> pd.Series:
        known: dict = {}
        return pd.Series([text_features(t, known, learned) for t in texts])

    return features(text)


@F.pandas_udf(ArrayType(StringType()))
def terms_of(texts: pd.Series) -> pd.Series:
    """The different terms of each text."""
    return pd.Series([list({term for token in set((t or "").split()) for term in terms(token.strip(string.punctuation).lower())}) for t in texts])


def learned_terms(rows: DataFrame) -> dict[str, float]:
    """Terms that mark toxic texts in the rows (_label, _text), with the logarithm of how much more frequent they are there.

    The rows are part of the training sample, so the list is bounded by its words.
    """
    toxic, total = rows.agg(F.sum("_label"), F.count("*")).first()
    counts = rows.select("_label", F.explode(terms_of("_text")).alias("term")).where("term != ''").groupBy("term").agg(F.sum("_label").alias("toxic"), F.count("*").alias("n"))
    # Half a text more on either side keeps rare terms from looking certain.
    ratio = (F.col("toxic") + 0.5) / ((toxic or 0) + 1) / ((F.col("n") - F.col("toxic") + 0.5) / (total - (toxic or 0) + 1))
    found = counts.withColumn("ratio", ratio).where((F.col("toxic") >= LEAST_TOXIC) & (F.col("ratio") >= LEAST_RATIO))
    return {r["term"]: math.log(r["ratio"]) for r in found.collect()}


@dataclass
class ToxicityModel:
    """Fitted trees with their calibration curve; without either, ``prior`` is every score."""

    trees: GBTClassificationModel | None
    curve: IsotonicRegressionModel | None
    prior: float = 0.0
    learned: Mapping[str, float] = field(default_factory=dict)

    def score(self, docs: DataFrame, text: str = "text", score: str = "score") -> DataFrame:
        """``docs`` with a column of probabilities from 0 to 1; a null text counts as empty."""
        if self.trees is None:
            return docs.withColumn(score, F.lit(self.prior))
        kept = [F.col(f"_row.{c}").alias(c) for c in docs.columns if c != score]
        rows = docs.select(F.struct(*docs.columns).alias("_row"), array_to_vector(features_of(text, self.learned)).alias("_features"))
        raw = _raw_scores(self.trees, rows)
        return self.curve.transform(raw).select(*kept, F.greatest(F.lit(0.0), F.least(F.lit(1.0), "_score")).alias(score))


def _raw_scores(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return trees.transform(rows).withColumn("_raw", vector_to_array("probability")[1])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_rows: int = MAX_TRAINING_ROWS,
    trees: int = 30,
) -> ToxicityModel:
    """Fit on the documents that ``labels`` (key, label 0/1) names, ``max_rows`` at most.

    Rows without a key or label are ignored and a key with several labels
    counts as toxic if one of them says so.  With no labelled document, or
    only one kind, every later score is the share of toxic rows (0 if none).
    """
    chosen = (
        labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(key).alias("_key"))
        .agg(F.max(label).cast("double").alias("_label"))
        .orderBy(F.xxhash64("_key"), "_key")
        .limit(max_rows)
    )
    stages = Stages(docs.sparkSession, "toxicity")
    # The chosen labels are max_rows rows of two numbers, so they may be broadcast.
    part = F.pmod(F.xxhash64("_key", F.lit(7)), F.lit(4))
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_key")
    texts = stages.write(texts.select("_label", "_text", part.alias("_part")), "texts")
    learned = learned_terms(texts.where("_part >= 2"))
    rows = texts.where("_part < 2").select("_label", features_of("_text", learned).alias("_values"), (F.col("_part") == 0).alias("_late"))
    rows = stages.write(rows, "training")
    counts = {(r["_late"], r["_label"]): r["n"] for r in rows.groupBy("_late", "_label").agg(F.count("*").alias("n")).collect()}
    total = sum(counts.values())
    if {(late, y) for late in (False, True) for y in (0.0, 1.0)} - counts.keys():
        toxic = sum(n for (_, y), n in counts.items() if y == 1.0)
        return ToxicityModel(None, None, toxic / total if total else 0.0)
    rows = rows.coalesce(4).withColumn("_features", array_to_vector("_values")).cache()
    model = GBTClassifier(
        featuresCol="_features", labelCol="_label", maxIter=trees, maxDepth=3, stepSize=0.2, minInstancesPerNode=5, seed=11
    ).fit(rows.where(~F.col("_late")))
    curve = IsotonicRegression(featuresCol="_raw", labelCol="_label", predictionCol="_score").fit(
        _raw_scores(model, rows.where("_late"))
    )
    rows.unpersist()
    return ToxicityModel(model, curve, learned=learned)
