"""The text operators over a folder of tables, with the settings for production runs."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm import archives, bpe, codes, exact, infill, mixing, quality, repeats, secrets, simhash, toxicity, urls
from logpulse.llm.chain import LineChain
from logpulse.llm.common import looked_up, saved
from logpulse.session import new_run_dir

#: Listed hosts, with the start of a path, and what happens to pages under them.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rank_file() -> str:
    """The 50k byte-level rank file of the tokenizer folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups they link."""
    return simhash.simhash_groups(_table(spark, folder, "documents"), shingle_words=4, max_bits=4)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents equal but for white space, and the one of each that stays."""
    return exact.exact_groups(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of every document when sources are mixed to their target weights."""
    return mixing.mix_sources(_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "slot")


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and round-trip digests of all documents."""
    return bpe.token_digests(_table(spark, folder, "documents"), rank_file())


def held_out() -> Column:
    """Whether a document's label is kept for tests: the case for one id in five, by checksum."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def line_model(spark: SparkSession, folder: str) -> LineChain:
    """The model of good lines, learnt from the quality labels that aren't held out."""
    labels = _table(spark, folder, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("good"))
    return quality.learn_lines(_table(spark, folder, "documents"), labels)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdicts of the quality rules for all documents."""
    return quality.quality_rules(_table(spark, folder, "documents"), line_model(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, marked where their label was held out."""
    scores = quality.quality_scores(_table(spark, folder, "documents"), line_model(spark, folder), threshold=0.3)
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents, marked where their label was held out."""
    labels = _table(spark, folder, "labels").where(~held_out()).select("doc_id", "toxic")
    scores = toxicity.toxicity_scores(_table(spark, folder, "documents"), labels, threshold=0.5)
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and their look-alikes in all documents."""
    return secrets.scan_secrets(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page, by its address; names are split by the words of all page titles."""
    pages = _table(spark, folder, "pages")
    title = F.regexp_extract(F.coalesce("html", F.lit("")), r"(?is)<title>(.*?)</title>", 1)
    return urls.judge_urls(pages, URL_RULES, urls.word_frequencies(title, pages))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left once passages of 100 repeated bytes are cut out."""
    left = repeats.without_repeats(_table(spark, folder, "documents"), width=100)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What web archives of all pages hold, after they are written and read back.

    Pages with the html of another one are kept as references to it.
    """
    packages = archives.write_packages(archives.page_records(_table(spark, folder, "pages")), new_run_dir(spark, "web-archives"))
    records = archives.read_packages(packages)

    def page(column: str) -> Column:
        return F.regexp_extract(F.coalesce(column, F.lit("")), r"^urn:page:(.*)$", 1).try_cast("bigint")

    # The digest of a stored payload is that of the bytes as read.
    digest = F.coalesce(F.sha1("payload"), "payload_digest")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))


def infill_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is cut for fill-in-the-middle training, with digests of the result and of the text rebuilt from it."""
    rows = infill.fill_in_middle(_table(spark, folder, "documents"), seed=1)
    restored = infill.restored_text(F.col("output"), F.col("form"))
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256")]
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all vectors with their errors, the error of each label, and a digest of the codebooks."""
    rows, books = codes.compress_vectors(_table(spark, folder, "embeddings"), parts=16, entries=64, rounds=2)
    rows = saved(rows.withColumn("labelled", F.struct("label")))
    labels = rows.groupBy("labelled").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    found = looked_up(rows, labels, "labelled")
    return found.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
