"""URL filter: listed hosts and paths first, then a classifier over the words of the address.

Host names run words together. They are split into the likeliest words under
their frequencies, and a multinomial naive Bayes model scores the words of
host and path.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.llm.common import looked_up, saved, words_inside

#: Words of unwanted hosts, by which addresses are labelled for training.
UNWANTED = "casino bet bets poker pills viagra adult porn xxx spam ads track tracker malware phishing warez loan loans".split()
#: Dimensions into which the words of an address are hashed.
DIMENSIONS = 1 << 16
#: Letters that a part of a host name may have; longer words can't be in one.
LONGEST = 63
#: Letters of a path that are split into words together.
RUN = 2_000


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with a-z for A-Z; empty without ://."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ? or #; empty without ://."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, such as example.org/es/, that covers the host or a parent domain and starts the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, start = rule.split("/", 1)
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def word_splitter(counts: dict[str, int], times: int | None = None) -> Callable[[str], list[str]]:
    """A function that cuts a run of letters into its likeliest words.

    A word costs its negative log frequency. Letters outside of any word cost as
    much as a rare word each, so names are left whole only if nothing fits.
    times: the sum of all counts, if counts has only the words that a name may need.
    """
    total, longest = math.log((sum(counts.values()) if times is None else times) + 1), max(map(len, counts), default=1)
    cost = {w: total - math.log(n) for w, n in counts.items()}

    def split(name: str) -> list[str]:
        best = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            ways = [(best[at][0] + cost.get(name[at:end], total + 3 if end - at == 1 else math.inf), at) for at in range(max(0, end - longest), end)]
            best.append(min(ways))
        words, end = [], len(name)
        while end:
            at = best[end][1]
            known = name[at:end] in cost
            if known or not words or words[-1] in cost:
                words.append(name[at:end])
            else:  # letters outside of any word stay together
                words[-1] = name[at:end] + words[-1]
            end = at
        return words[::-1]

    return split


def letter_runs(host: Column, path: Column) -> Column:
    """The runs of letters of host and path in order, as name and whether it is of the path.

    Runs of more than RUN letters come in pieces, so that none has too many parts to look up.
    """

    @F.arrow_udf("array<struct<name:string,in_path:boolean>>")
    def runs(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        rows = []
        for h, p in zip(hosts.to_pylist(), paths.to_pylist()):
            rows.append([{"name": r, "in_path": of} for text, of in ((h, False), (p.lower(), True)) for r in re.findall(rf"[^\W\d_]{{1,{RUN}}}", text)])
        return pa.array(rows, pa.list_(pa.struct([("name", pa.string()), ("in_path", pa.bool_())])))

    return runs(host, path)


def split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """name and parts, its likeliest words, of each distinct name; each is split with the counted words inside it."""
    times, shortest, longest = counts.agg(F.sum("times"), F.min(F.length("word")), F.max(F.length("word"))).first()

    @F.arrow_udf("array<string>")
    def split(names: pa.Array, words: pa.Array) -> pa.Array:
        rows = [word_splitter({w["word"]: w["times"] for w in ws or []}, times or 0)(n) for n, ws in zip(names.to_pylist(), words.to_pylist())]
        return pa.array(rows, pa.list_(pa.string()))

    names = saved(names.select("name").distinct())
    found = words_inside(names, counts, shortest or 1, longest or 0)
    return saved(names.join(found, "name", "left").select("name", split("name", "words").alias("parts")))


def with_address_words(urls: DataFrame, counts: DataFrame) -> DataFrame:
    """urls with words: those of the host, and those of the path marked by a slash."""
    rows = saved(urls.withColumn("runs", letter_runs(F.col("host"), F.col("path"))).withColumn("row", F.monotonically_increasing_id()))
    runs = rows.select("row", F.posexplode("runs").alias("at", "run")).select("row", "at", "run.*")
    parts = F.when(F.col("in_path"), F.transform("parts", lambda w: F.concat(F.lit("/"), w))).otherwise(F.col("parts"))
    words = looked_up(runs, split_names(runs, counts), "name").select("row", F.struct("at", parts.alias("parts")).alias("one"))
    words = words.groupBy("row").agg(F.flatten(F.array_sort(F.collect_list("one")).getField("parts")).alias("words"))
    none = F.array().cast("array<string>")
    return rows.join(words, "row", "left").withColumn("words", F.coalesce("words", none)).drop("row", "runs")


def word_frequencies(text: Column, rows: DataFrame) -> DataFrame:
    """word and times of all words of two letters or more, of any script, that fit into a host name."""
    words = F.regexp_extract_all(F.lower(text), F.lit(rf"(?<!\p{{L}})\p{{L}}{{2,{LONGEST}}}+(?!\p{{L}})"), F.lit(0))
    return saved(rows.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("times")))


def judge_urls(
    pages: DataFrame, rules: dict[str, str], counts: DataFrame | dict[str, int], labelled: DataFrame | None = None, unwanted: list[str] = UNWANTED
) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) of each row of pages.

    The longest rule that fits decides. All other addresses are judged by the
    model. It learns from labelled, a table of url and unwanted (0 or 1; null
    labels are ignored), or without one from the pages themselves, taking those
    with an unwanted word in their host as the ones to block. A null url, or one
    without ://, has no words and gets the commoner verdict. Without an example
    of both kinds the model allows all.
    Names are split by counts, a table of word and times or a dictionary.
    Other columns are ignored; an empty table gives an empty result.
    """
    spark, kinds = pages.sparkSession, "word string, times bigint"
    if isinstance(counts, dict):
        counts = spark.createDataFrame(list(counts.items()), kinds)
    least = (counts.agg(F.sum("times")).first()[0] or 0) // 10_000 + 1
    counts = counts.unionByName(spark.createDataFrame([(w, least) for w in unwanted], kinds))
    counts = saved(counts.groupBy("word").agg(F.max("times").alias("times")))
    address = [host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")]
    urls = pages.select("page_id", *address)
    urls = urls.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    rows = saved(with_address_words(urls, counts))
    hashed = HashingTF(inputCol="words", outputCol="features", numFeatures=DIMENSIONS)
    if labelled is None:
        known = rows.withColumn("label", F.arrays_overlap("words", F.array(*map(F.lit, unwanted))).cast("double"))
    else:
        known = labelled.where("unwanted is not null").select(*address, F.col("unwanted").cast("double").alias("label"))
        known = saved(with_address_words(known, counts))
    known = hashed.transform(known.where(F.size("words") > 0))
    listed = F.element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), F.col("rule"))
    if known.select("label").distinct().count() < 2:
        return rows.select("page_id", "host", "path", "rule", F.coalesce(listed, F.lit("allow")).alias("verdict"))
    model = NaiveBayes(modelType="multinomial", smoothing=0.01).fit(known)
    scored = model.transform(hashed.transform(rows)).withColumn("risk", vector_to_array("probability")[1])
    verdict = F.coalesce(listed, F.when(F.col("risk") >= 0.5, "block").otherwise("allow"))
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "risk")
