"""Toxicity scores from gradient-boosted trees over a few dense features of the text."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.llm.common import saved, smallest_hashes, whole_text

#: Labelled documents that the trees, and then the calibration, learn from, at most.
TRAINING_DOCUMENTS = 20_000
#: Common insults that the lexicon starts with, in English, German, French and Spanish.
INSULTS = (
    "idiot moron loser trash stupid worthless disgusting clown scum pathetic dumb garbage filth freak imbecile jerk ugly vermin "
    "dummkopf abschaum trottel widerlich crétin ordure imbécile minable estúpido basura imbécil asqueroso"
).split()
#: Words that address the reader, in the same languages.
ADDRESSED = "you your you're u du dich dein deine tu te ton toi vous tú ti usted eres".split()
#: Words before or after an insult among which one may address the reader.
NEARBY = 5
#: Digits and signs used in place of letters.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
#: A word joins the lexicon if it is in so many toxic documents and share of them, and in few others.
LEARNT_DOCUMENTS, LEARNT_SHARE, LEARNT_PURITY = 5, 0.005, 0.7
_WORDS = re.compile(r"[^\W\d_]+")
_ADDRESSED = frozenset(w.encode() for w in ADDRESSED)
_KINDS = [np.isin(np.arange(256), list(x)) for x in (range(65, 91), range(97, 123), b"!?", b".,;:", b"*#$%&@0134578")]


def letter_words(text: str) -> list[bytes]:
    """The runs of letters of any script, as UTF-8."""
    return " ".join(_WORDS.findall(text)).encode().split()


def text_features(text: bytes, lexicon: frozenset[bytes]) -> list[float]:
    """Lexicon densities, insults near the second person, capitals, punctuation and disguises."""
    data = np.frombuffer(text, np.uint8)
    upper, lower, calls, stops, signs = (np.count_nonzero(kind[data]) for kind in _KINDS)
    plain = text.decode(errors="replace").lower()
    words = letter_words(plain)
    found = [i for i, w in enumerate(words) if w in lexicon]
    address = sum(not _ADDRESSED.isdisjoint(words[max(0, i - NEARBY) : i + NEARBY + 1]) for i in found)
    hidden = sum(w in lexicon for w in letter_words(plain.translate(DISGUISES))) - len(found)
    share = 100 / max(1, len(words))
    return [
        float(len(found)), share * len(found), float(len({words[i] for i in found})), share * address,
        upper / max(1, upper + lower), share * calls, share * stops, share * signs, share * max(0, hidden),
    ]


def toxicity_features(text: Column, lexicon: list[str]) -> Column:
    """The features of whole texts as array<double>; null counts as empty."""
    words = frozenset(w.encode() for w in lexicon)

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t.as_buffer().to_pybytes(), words) for t in texts.cast(pa.binary())], pa.list_(pa.float64()))

    return features(F.coalesce(text, F.lit("")))


def learnt_insults(docs: DataFrame, known: DataFrame) -> list[str]:
    """Words that stand in many toxic documents and hardly in others, from documents with a label.

    known: doc_id and toxic, few enough to be sent to every task.
    """
    toxic = known.agg(F.sum("toxic")).first()[0] or 0
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}+"), F.lit(0)))
    counts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("toxic", F.explode(words).alias("word")).groupBy("word")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    often = (F.col("toxic") >= max(LEARNT_DOCUMENTS, LEARNT_SHARE * toxic)) & (F.col("toxic") >= LEARNT_PURITY * F.col("n"))
    return [r.word for r in counts.where(often).orderBy("word").collect()]


def toxicity_scores(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS, threshold: float = 0.5) -> DataFrame:
    """doc_id, score (0 to 1, higher is more toxic) and predicted of each row of docs.

    labels: doc_id and toxic (0 or 1) of the documents to learn from; null labels
    are ignored. Of more than about `most` the ones of the smallest hashes are taken:
    four in five add words to the lexicon and train the trees, the others the
    isotonic calibration of their margins. Without labels of both kinds every score is that kind, or 0. Null
    counts as empty, and empty texts are scored by their features like any
    other. Other columns are ignored; an empty table gives an empty result.
    """
    some = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic"))
    some = saved(smallest_hashes(some, ["doc_id"], most))
    turn = F.pmod(F.xxhash64(F.lit("calibration"), "doc_id"), F.lit(5))
    lexicon = INSULTS + learnt_insults(docs, some.where(turn > 0))
    rows = saved(docs.select("doc_id", toxicity_features(whole_text(), lexicon).alias("values")))
    known = saved(rows.join(F.broadcast(some), "doc_id").select("doc_id", "toxic", array_to_vector("values").alias("features")))
    kinds = {(r.toxic, r.later) for r in known.select("toxic", (turn == 0).alias("later")).distinct().collect()}
    if len(kinds) < 4:
        only = known.agg(F.min("toxic")).first()[0] or 0.0
        return rows.select("doc_id", F.lit(only).alias("score"), F.lit(int(only >= threshold)).alias("predicted"))
    trees = GBTClassifier(labelCol="toxic", predictionCol="side", maxIter=20, maxDepth=3, stepSize=0.3, seed=1).fit(known.where(turn > 0))
    margin = vector_to_array("rawPrediction")[1]
    fitted = IsotonicRegression(labelCol="toxic", featuresCol="margin").fit(trees.transform(known.where(turn == 0)).withColumn("margin", margin))
    scored = trees.transform(rows.select("doc_id", array_to_vector("values").alias("features"))).withColumn("margin", margin)
    # Steps of the calibration tie many documents; a trace of the margin keeps their order.
    score = 0.999 * F.col("prediction") + 0.001 / (1 + F.exp(-F.col("margin")))
    scored = fitted.transform(scored).select("doc_id", score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
