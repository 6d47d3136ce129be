"""Find credentials in texts and tell them from other long codes with a random forest.

Candidates are long runs of code characters, and values of any length and characters that
follow an assignment, a credential word or a user name in an address. A forest trained on
labelled findings then removes false alarms such as checksums, long words and file names. It looks
at a candidate's length and character kinds, how far its letter transitions and parts agree
with the corpus dictionary, whether it stands in a path, and the words beside it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.rows import bounded_sample
from shelfspark.session import ensure_checkpoint_dir

LONG_CODE = re.compile(r"[A-Za-z0-9+/_\-]{16,}")
# What stands before a value: an assignment, or a credential word in running text.
ASSIGNMENT = re.compile(r"[=:]+>?[ \t]*")
CREDENTIAL_WORD = re.compile(
    r"(?:pass(?:word|wort|phrase|code|wd)|pwd|kennwort|contraseña|mot de passe|secret|token|key|bearer|credential)s?"
    r"[\"']?[ \t]+(?:(?:is|was|ist|war|es|est)[ \t]+)?", re.IGNORECASE)
# Up to the closing quote, or to white space or the next name of a list such as a=1&b=2.
VALUE = re.compile(r"""(?!//|[=:])(?:"([^"\n]+)"|'([^'\n]+)'|["']?([^\s"'](?:(?![&;,]["']?\w{1,64}["']?[=:])\S)*))""")
ADDRESS = re.compile(r"[^\s/]+")
USER = re.compile(r"[^:]:")
BEFORE_HOST = re.compile(r".*@(?=[\w\[])")
DICTIONARY_WORDS = 5000
SAMPLE_ROWS = 20_000
CONTEXT_CHARS = 40
WORD_BINS = 12
SECRET_PROBABILITY = 0.5


def _value_spans(text: str, before: re.Pattern) -> set[tuple[int, int]]:
    """Values that follow ``before``. Of values within each other that end alike, as in
    ``a=b=c``, only the first and the last are listed."""
    spans, first, last, reach = set(), None, None, 0
    for m in before.finditer(text):
        start = m.end()
        if start < reach and text[start] not in "\"'=:" and not text.startswith("//", start):
            last = start
            continue
        if value := VALUE.match(text, start):
            if first:
                spans |= {first, (last, first[1])}
            first, (last, end) = None, value.span(value.lastindex)
            if value.lastindex == 3:
                reach = end
                end = last + len(value[3].rstrip("\"'.,;:)]}>"))
            first = (last, end)
    return spans | ({first, (last, first[1])} if first else set())


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of every candidate in ``text``, in order.

    Candidates may overlap, but no character is in more than a few.
    """
    spans = {m.span() for m in LONG_CODE.finditer(text)} | _value_spans(text, ASSIGNMENT) | _value_spans(text, CREDENTIAL_WORD)
    if "@" in text:
        for part in ADDRESS.finditer(text):
            # Found from both ends: one pattern for all of it would try every colon anew.
            if "@" in part[0] and (user := USER.search(part[0])) and (host := BEFORE_HOST.match(part[0])):
                spans.add((part.start() + user.end(), part.start() + host.end() - 1))
    return sorted((start, end) for start, end in spans if start < end)


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, start, candidate, before, after): every candidate in whole texts, with the text
    around it. Starts count characters from 0; null texts hold none."""
    kind = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, texts = batch.columns
            rows = [(i, start, text[start:end], text[max(0, start - CONTEXT_CHARS):start], text[end:end + CONTEXT_CHARS])
                    for i, text in enumerate(t.as_py() for t in texts) if text for start, end in candidate_spans(text)]
            if rows:
                at, starts, *found = zip(*rows)
                yield pa.RecordBatch.from_arrays([names.take(pa.array(at)), pa.array(starts), *map(pa.array, found)],
                                                 names=["doc_id", "start", "candidate", "before", "after"])

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        scan, f"doc_id {kind}, start long, candidate string, before string, after string")


def corpus_dictionary(docs: DataFrame, text_col: str = "text", most: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent words of 3 to 12 plain letters over all texts."""
    word = F.explode(F.split(F.lower(F.col(text_col)), "[^a-z]+")).alias("word")
    counts = docs.select(word).where(F.length("word").between(3, 12)).groupBy("word").count()
    return [r.word for r in counts.orderBy(F.col("count").desc(), "word").limit(most).collect()]


class CandidateFeatures:
    """Numbers that describe a candidate and its surroundings."""

    def __init__(self, dictionary: list[str]):
        self._words = frozenset(dictionary)
        pairs = Counter(p for w in dictionary for p in zip(w, w[1:]))
        firsts = Counter(c for w in dictionary for c in w[:-1])
        self._pairs = {p: math.log((n + 0.1) / (firsts[p[0]] + 2.6)) for p, n in pairs.items()}

    def _covered(self, text: str) -> float:
        covered, i = 0, 0
        while i < len(text):
            size = next((k for k in range(12, 2, -1) if text[i:i + k] in self._words), 0)
            covered += size
            i += size or 1
        return covered / max(len(text), 1)

    def __call__(self, candidate: str, before: str, after: str) -> list[float]:
        low, n = candidate.lower(), len(candidate)
        kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s" for c in candidate]
        letters = [self._pairs.get(p, -6.0) for p in zip(low, low[1:]) if p[0].isalpha() and p[1].isalpha()]
        beside = [0.0] * (2 * WORD_BINS)
        for k, words in enumerate((re.findall(r"[a-z]+", before.lower())[-2:], re.findall(r"[a-z]+", after.lower())[:1])):
            for word in words:
                beside[k * WORD_BINS + crc32(word.encode()) % WORD_BINS] = 1.0
        return [float(n), sum(a != b for a, b in zip(kinds, kinds[1:])) / n, *(kinds.count(k) / n for k in "dul"),
                sum(letters) / max(len(letters), 1), self._covered(low),
                float("/" in candidate or before.endswith(("/", "."))), float(after.startswith((".", "/"))),
                float(before.rstrip("\"' ").endswith(("=", ":"))), *beside]


def _with_features(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    describe = CandidateFeatures(dictionary)

    def batch(candidate: pd.Series, before: pd.Series, after: pd.Series) -> pd.Series:
        return pd.Series([describe(c or "", b or "", a or "") for c, b, a in zip(candidate, before, after)])

    return findings.withColumn("_features", array_to_vector(F.pandas_udf(batch, "array<double>")("candidate", "before", "after")))


def train_secret_forest(labelled: DataFrame, dictionary: list[str],
                        sample_rows: int = SAMPLE_ROWS) -> RandomForestClassificationModel | None:
    """Fit on at most ``sample_rows`` findings with a ``label`` (1: secret), chosen by a hash of
    the candidate; None without both labels."""
    ensure_checkpoint_dir(labelled.sparkSession)
    sample = bounded_sample(labelled.where("label is not null"), "candidate", sample_rows)
    ready = _with_features(sample, dictionary).select("_features", F.col("label").cast("double").alias("label")).coalesce(1).checkpoint()
    if ready.select("label").distinct().count() < 2:
        return None
    return RandomForestClassifier(featuresCol="_features", labelCol="label", predictionCol="_class", rawPredictionCol="_raw",
                                  probabilityCol="_probability", numTrees=30, maxDepth=6, seed=7).fit(ready)


def classify_secrets(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every candidate of ``docs`` with the ``probability`` that it is a secret.

    ``labelled`` holds findings as :func:`find_candidates` gives them, with a 0/1 ``label``.
    Without both labels every candidate stays suspect, with probability 1. Repeated rows
    are searched each, and an empty table gives no findings.
    """
    dictionary = corpus_dictionary(docs, text_col)
    forest = train_secret_forest(labelled, dictionary)
    found = find_candidates(docs, id_col, text_col)
    if forest is None:
        return found.withColumn("probability", F.lit(1.0))
    scored = forest.transform(_with_features(found, dictionary))
    return scored.withColumn("probability", vector_to_array("_probability")[1]).drop("_features", "_raw", "_probability", "_class")
