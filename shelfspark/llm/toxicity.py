"""Score texts for toxicity with gradient-boosted trees over a few dense features.

A lexicon of words and word beginnings that mark toxic texts is learned from labelled ones.
The features are its densities, how often its words stand near a second-person word, and the
rates of capitals, punctuation and disguised spelling. Isotonic regression on rows that the
trees have not seen turns their margin into a probability.
"""

from __future__ import annotations

import math
import re
import string

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.rows import bounded_sample
from shelfspark.session import ensure_checkpoint_dir

SAMPLE_ROWS = 12_000
LEXICON_WORDS = 4000
TOXIC_SCORE = 0.7
NEAR_WORDS = 5
STEM_LETTERS = 4
# Second-person words in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine deiner ihr euch euer "
    "tu te toi ton ta tes vous votre vos tú ti tuyo usted ustedes vosotros".split())
# Characters that stand in for letters in disguised words.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
_DISGUISED = re.compile(r"[^\W\d_][0-9@$!*]+[^\W\d_]")
_EDGES = string.punctuation + "«»“”„‚’‘¡¿…–—"


def terms(text: str | None) -> list[str]:
    """Distinct lower-case words of a text, and their beginnings marked with a star."""
    words = {w.strip(_EDGES) for w in (text or "").lower().split()}
    return [*(words - {""}), *{w[:STEM_LETTERS] + "*" for w in words if len(w) > STEM_LETTERS}]


def learn_lexicon(labelled: DataFrame, most: int = LEXICON_WORDS) -> list[str]:
    """The terms of (text, label) rows that toxic texts hold far more often than chance."""
    split = F.pandas_udf(lambda texts: texts.map(terms), "array<string>")
    total, toxic = labelled.agg(F.count("*"), F.sum("label")).first()
    if not total or not toxic or toxic == total:
        return []
    share = toxic / total
    counts = labelled.select("label", F.explode(split("text")).alias("term")).groupBy("term").agg(
        F.count("*").alias("n"), F.sum("label").alias("bad"))
    excess = (F.col("bad") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    chosen = (counts.where((F.col("bad") >= 3) & (F.col("bad") > F.col("n") * max(0.5, share)))
              .select("term", excess.alias("excess")).where("excess >= 4").orderBy(F.col("excess").desc(), "term").limit(most))
    return sorted(r.term for r in chosen.collect())


def dense_features(text: str | None, lexicon: frozenset[str]) -> list[float]:
    """Lexicon, second-person, capital, punctuation and disguise rates of a whole text."""
    text = text or ""
    words = [w.strip(_EDGES) for w in text.lower().split()]
    hits = [i for i, w in enumerate(words) if w in lexicon]
    stems = sum(w[:STEM_LETTERS] + "*" in lexicon for w in words if len(w) > STEM_LETTERS)
    disguised = [m for m in text.split() if _DISGUISED.search(m)] if _DISGUISED.search(text) else []
    revealed = sum(w.lower().translate(DISGUISES).strip(_EDGES) in lexicon for w in disguised)
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR_WORDS):i + NEAR_WORDS + 1]) for i in hits)
    n, chars = len(words) + 10, len(text) + 50
    capitals = sum(map(str.isupper, text))
    marks = len(text.translate(_NO_MARKS))
    return [len(hits) / n, math.log1p(len(hits)), stems / n, math.log1p(stems), near / n, capitals / chars,
            (len(text) - marks) / chars, len(disguised) / n, revealed / n]


_NO_MARKS = str.maketrans("", "", string.punctuation)


def _features(lexicon: list[str]) -> Column:
    """Vector of the dense features of column ``text``."""
    known = frozenset(lexicon)
    dense = F.pandas_udf(lambda texts: texts.map(lambda t: dense_features(t, known)), "array<double>")
    return array_to_vector(dense("text")).alias("_features")


def train_toxicity(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[list[str], PipelineModel | float]:
    """Fit on at most ``sample_rows`` rows (id, text, label 0 or 1), chosen by a hash of the id.

    A quarter of them calibrates the trees. Without both classes in both parts there is
    nothing to learn, and the share of toxic rows stands in for the model.
    """
    ensure_checkpoint_dir(labelled.sparkSession)
    sample = bounded_sample(labelled.where(F.col("label").isNotNull()), "id", sample_rows)
    sample = sample.withColumn("calibrates", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(4)) == 0).checkpoint()
    parts = {r.calibrates: (r.n, r.bad) for r in sample.groupBy("calibrates").agg(F.count("*").alias("n"), F.sum("label").alias("bad")).collect()}
    total, toxic = (sum(p[i] for p in parts.values()) for i in (0, 1))
    if len(parts) < 2 or any(bad in (0, n) for n, bad in parts.values()):
        return [], toxic / total if total else 0.0
    lexicon = learn_lexicon(sample.where(~F.col("calibrates")))
    ready = sample.select(_features(lexicon), F.col("label").cast("double").alias("label"), "calibrates")
    ready = ready.coalesce(1 + sample_rows // 20_000).checkpoint()
    trees = GBTClassifier(featuresCol="_features", labelCol="label", predictionCol="_class", maxIter=15, maxDepth=3,
                          stepSize=0.3, seed=7, checkpointInterval=-1)
    trees = trees.setRawPredictionCol("_raw").setProbabilityCol("_probability").fit(ready.where(~F.col("calibrates")))
    margins = trees.transform(ready.where("calibrates")).withColumn("_margin", vector_to_array("_raw")[1])
    steps = IsotonicRegression(featuresCol="_margin", labelCol="label", predictionCol="_score").fit(margins)
    return lexicon, PipelineModel([trees, steps])


def score_toxicity(docs: DataFrame, lexicon: list[str], model: PipelineModel | float) -> DataFrame:
    """Add ``score`` from 0 to 1 to rows with a ``text``; a null text is scored as empty.

    A ``score`` column of the input is replaced.
    """
    if isinstance(model, float):
        return docs.withColumn("score", F.lit(model))
    trees, steps = model.stages
    # The models add columns of fixed names, so those of the input stay together in one.
    rows = docs.drop("score").select(F.struct("*").alias("row"), _features(lexicon))
    margins = trees.transform(rows).withColumn("_margin", vector_to_array("_raw")[1])
    # A trace of the margin itself orders texts that share a calibrated step.
    fine = 1 / (1 + F.exp(-F.col("_margin")))
    return steps.transform(margins).select("row.*", (0.999 * F.col("_score") + 0.001 * fine).alias("score"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document. A third of the ids is held out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    labels = bounded_sample(labels.where("label is not null"), "doc_id", SAMPLE_ROWS)
    labelled = docs.join(F.broadcast(labels), "doc_id").withColumnRenamed("doc_id", "id")
    scored = score_toxicity(docs, *train_toxicity(labelled))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
