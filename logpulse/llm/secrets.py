"""Secret scan: values that may be credentials, sifted by a random forest.

Every long run of key characters with a digit is a candidate, and so is every
value, of any length, that follows the name of a credential. The forest tells
credentials from ids, numbers and words by the candidate's length, the way its
characters change, how much of it dictionary words cover, whether it is part of
a path, and which words stand next to it.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.llm.common import looked_up, saved, smallest_hashes, whole_text, words_inside

#: Labelled findings that the forest learns from, at most.
TRAINING_FINDINGS = 20_000
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{16,}")
#: A candidate without the names and equals signs before it; those that pad its end stay.
VALUE = re.compile(r"(?:[^=]*+=++)*(.{16,})")
_NAMES = r"(?:token|secret|passw(?:or)?d|pwd|api[_-]?key|access[_-]?key|private[_-]?key|auth|bearer|credential)s?"
#: Names to which credentials are given.
NAMED = re.compile(rf"(?i){_NAMES}\W{{0,6}}$")
#: What follows such a name: a value in quotes, or one up to white space or a mark that ends it.
GIVEN = re.compile(
    rf"""(?i){_NAMES}(?P<sign>(?=[\s"'`\])}}\\=:>!])["'`\])}}\\]*+\s*+(?:!?[=:>]++\s*+)?+)"""
    r"""(?:(?P<quote>\\?["'`])(?P<quoted>(?:(?!(?P=quote))(?:\\.|[^\r\n]))++)(?P=quote)"""
    rf"""|["'`]?(?![\w.-]*{_NAMES}["'`]?\s*+[=:])(?P<plain>[^\s"'`<>&;,]*[^\s"'`<>&;,.:)\]}}]))"""
)
#: Forms that only credentials have: public prefixes of access keys, with their usual length.
KNOWN_FORMS = re.compile(
    r"(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36,}|glpat-[\w-]{20,}|xox[abpr]-[0-9A-Za-z-]{20,}|AIza[\w-]{35}|[sr]k_live_[0-9A-Za-z]{20,}"
    r"|eyJ[\w-]{10,}\.eyJ[\w-]{10,}\.[\w-]{10,}"
)
#: The line before the letters of a private key.
KEY_BLOCK = re.compile(r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----\s*$")
#: Values that are no credentials whatever they are given to: plain words and numbers.
PLAIN = re.compile(r"(?:[A-Z]?[a-z]+|[A-Z]+)(?:[ _.-](?:[A-Z]?[a-z]+|[A-Z]+))*[.()]*|[\d.,+-]+")
#: One of these stands in every text that has such a name.
_HINTS = "token secret passw pwd key auth bearer credential".split()
#: Names of things that look like credentials.
HARMLESS = re.compile(r"(?i)(?:sha\d*|md5|checksum|digest|commit|revision|uuid|guid|etag|integrity|order|invoice|phone|isbn|example|placeholder)\W{0,6}$")
#: Letters of a dictionary word; shorter ones turn up in random strings.
SHORTEST, LONGEST = 4, 24
#: Letters of a run that are looked up together.
RUN = 1_000
#: Buckets into which the words next to a candidate are hashed.
NEIGHBOURS = 64
_LETTERS = re.compile(r"[^\W\d_]+")
FEATURES = "array<struct<start:bigint,length:bigint,values:array<double>,runs:array<string>,secret:boolean>>"


def word_counts(text: Column, rows: DataFrame) -> DataFrame:
    """word and times of all dictionary words of a text column: those that stand on their own."""
    words = F.regexp_extract_all(F.lower(text), F.lit(rf"\b[a-z]{{{SHORTEST},{LONGEST}}}\b"), F.lit(0))
    return saved(rows.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("times")))


def letter_runs(value: str) -> list[str]:
    """The runs of letters that are long enough for a dictionary word.

    Long runs come in pieces that share LONGEST letters, so that no word is cut
    and no piece has many parts to look up.
    """
    runs = re.findall(rf"[a-z]{{{SHORTEST},}}", value.lower())
    return [r[at : at + RUN + LONGEST] for r in runs for at in range(0, max(1, len(r) - LONGEST), RUN)]


def dictionary_coverage(value: str, words: frozenset[str]) -> float:
    """Share of the characters that dictionary words cover, taking the longest word at each place."""
    covered = 0
    for run in letter_runs(value):
        at = 0
        while at <= min(len(run) - SHORTEST, RUN - 1):
            size = next((n for n in range(min(LONGEST, len(run) - at), SHORTEST - 1, -1) if run[at : at + n] in words), 0)
            covered += size
            at += size or 1
    return min(1.0, covered / len(value))


def covered_letters(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """name and covered, the letters that dictionary words cover, of each run of letters in column name that has any."""

    @F.arrow_udf("double")
    def covered(names: pa.Array, words: pa.Array) -> pa.Array:
        return pa.array([len(n) * dictionary_coverage(n, frozenset(w)) for n, w in zip(names.to_pylist(), words.to_pylist())], pa.float64())

    found = words_inside(runs.select("name").distinct(), counts, SHORTEST, LONGEST)
    return saved(found.select("name", covered("name", F.col("words.word")).alias("covered")))


def finding_features(text: str, start: int, end: int) -> list[float]:
    """Features of the candidate text[start:end] and its surroundings, all but its dictionary coverage."""
    value, before, after = text[start:end], text[max(0, start - 40) : start], text[end : end + 40]
    kinds = np.array([0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3 for c in value])
    neighbours = np.zeros(NEIGHBOURS)
    for word in _LETTERS.findall(before.lower())[-2:] + _LETTERS.findall(after.lower())[:1]:
        neighbours[zlib.crc32(word.encode()) % NEIGHBOURS] = 1
    return [
        float(len(value)), float(np.mean(kinds[1:] != kinds[:-1])), float(np.mean(kinds == 0)), len({*value}) / len(value),
        float(value.count("/")), float(value.count(".")), float(before[-1:] in {"/", ":", "@", "\\"}),
        float(bool(re.fullmatch(r"[0-9a-fA-F]+", value))), float(before[-1:] in {'"', "'"} and before[-1:] == after[:1]), *neighbours.tolist(),
    ]


def candidate_spans(text: str) -> list[tuple[int, int, bool | None]]:
    """First and last place of each candidate, and whether it surely is a secret, surely not, or neither (None).

    Known forms of keys are secrets, and so are values given to the name of a
    credential, but for plain words without quotes. Numbers, words and what a harmless name
    stands before are none. Nothing is said of other strings without a name. A
    value after a credential's name and no more than white space counts as given
    to it only if it is long and has a digit: most are words of a sentence.
    """
    given, rest, at = [], [], 0
    lower = text.lower()
    if any(hint in lower for hint in _HINTS):
        for match in GIVEN.finditer(text):
            start, end = match.span("quoted" if match["quoted"] else "plain")
            value = text[start:end]
            if match["sign"].strip():
                given.append((start, end, bool(match["quoted"]) or not PLAIN.fullmatch(value)))
            elif not re.search(r"\s", value):
                given.append((start, end, len(value) >= 16 and any(c.isdigit() for c in value)))
    for match in CANDIDATE.finditer(text):
        start, end = VALUE.match(text, *match.span()).span(1)
        while at < len(given) and given[at][1] <= start:
            at += 1
        if (at == len(given) or given[at][0] >= end) and any(c.isdigit() for c in text[start:end]):
            before = text[max(0, start - 40) : start]
            known = KNOWN_FORMS.fullmatch(text, start, end) or KEY_BLOCK.search(before)
            harmless = HARMLESS.search(before) or PLAIN.fullmatch(text, start, end)
            rest.append((start, end, True if known else False if harmless else True if NAMED.search(before) else None))
    return sorted(given + rest, key=lambda span: span[:2])


def candidates(text: Column) -> Column:
    """Place, length, features and runs of letters of every candidate in whole texts, and whether it surely is a secret."""

    @F.arrow_udf(FEATURES)
    def found(texts: pa.Array) -> pa.Array:
        parts = [("start", pa.int64()), ("length", pa.int64()), ("values", pa.list_(pa.float64())), ("runs", pa.list_(pa.string())), ("secret", pa.bool_())]
        rows = []
        for text in texts.to_pylist():
            rows.append([
                {"start": a, "length": b - a, "values": finding_features(text, a, b), "runs": letter_runs(text[a:b]), "secret": secret}
                for a, b, secret in candidate_spans(text)
            ])
        return pa.array(rows, pa.list_(pa.struct(parts)))

    return found(F.coalesce(text, F.lit("")))


def scan_secrets(docs: DataFrame, findings: DataFrame | None = None, most: int = TRAINING_FINDINGS, threshold: float = 0.5) -> DataFrame:
    """doc_id, start, length, score and is_secret of every candidate in docs.

    findings: reviewed candidates to learn from, as doc_id, start (in code
    points, from 0) and secret (0 or 1). Without them, the forest learns from
    the candidates of which candidate_spans is sure, and judges the others. Of
    more than about `most` findings the ones of the smallest hashes are taken. If
    all are of one kind, so are all scores. Null and empty texts have no candidates; other columns are ignored.
    The names themselves are no features: the forest finds out from reviewed or
    named examples which words next to a candidate matter.
    """
    rows = docs.select("doc_id", F.explode(candidates(whole_text())).alias("c")).select("doc_id", "c.*")
    rows = saved(rows.withColumn("row", F.monotonically_increasing_id()))
    runs = rows.select("row", F.explode("runs").alias("name"))
    covered = looked_up(runs, covered_letters(runs, word_counts(whole_text(), docs)), "name").groupBy("row").agg(F.sum("covered").alias("covered"))
    coverage = F.coalesce(F.col("covered") / F.col("length"), F.lit(0.0))
    rows = saved(rows.join(covered, "row", "left").withColumn("values", F.concat("values", F.array(coverage))).drop("row", "runs", "covered"))
    if findings is None:
        known = rows.where("secret is not null").withColumn("secret", F.col("secret").cast("double"))
    else:
        known = rows.drop("secret").join(findings.where("secret is not null").select("doc_id", "start", F.col("secret").cast("double")), ["doc_id", "start"])
    known = smallest_hashes(known, ["doc_id", "start"], most)
    known = saved(known.select("secret", array_to_vector("values").alias("features")))
    kinds = [r.secret for r in known.select("secret").distinct().collect()]
    if len(kinds) < 2:
        scored = rows.withColumn("score", F.lit(kinds[0] if kinds else 0.0))
    else:
        forest = RandomForestClassifier(labelCol="secret", numTrees=50, maxDepth=8, featureSubsetStrategy="onethird", seed=1).fit(known)
        scored = forest.transform(rows.withColumn("features", array_to_vector("values"))).withColumn("score", vector_to_array("probability")[1])
    return scored.select("doc_id", "start", "length", "score", (F.col("score") >= threshold).alias("is_secret"))
