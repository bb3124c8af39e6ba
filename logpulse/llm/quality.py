"""Line-by-line text quality: which lines are content, and which documents to keep.

A conditional random field reads a document's lines in order, each by its own
features and those of its neighbours. The quality rules take the likeliest
labelling and keep documents that are mostly content; the quality score is the
mean probability of a good line, weighted by length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.llm.chain import LineChain, best_states, fit_chain, good_marginals
from logpulse.llm.common import smallest_hashes, whole_text

#: Documents with a label that the model learns from, at most.
TRAINING_DOCUMENTS = 4_000
#: Lines of a document that stand together in training; scoring takes whole documents.
TRAINING_LINES = 64
#: Lines that the model learns from, at most; documents with more than their share give as many from their start.
ALL_TRAINING_LINES = 1_000_000
#: Bytes of text whose lines are measured at once.
CHUNK = 1 << 22
#: Smallest share of content, by length, of a document to keep.
CONTENT_SHARE = 0.5
SYMBOLS = b"#*$%&|<>"
_BYTES = np.arange(256)
_SPACE = np.isin(_BYTES, list(b" \t\n\x0b\x0c\r"))
_COUNTED = [
    (_BYTES & 0xC0 != 0x80) & ~_SPACE,  # characters of words
    (_BYTES >= 65) & (_BYTES <= 90),
    (_BYTES >= 97) & (_BYTES <= 122),
    np.isin(_BYTES, list(SYMBOLS)),
    np.isin(_BYTES, list(b"!?")),
    np.isin(_BYTES, list(b".,;:")),
    (_BYTES >= 48) & (_BYTES <= 57),
]


def _chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in texts.cast(pa.binary()).to_pylist():
        held.append(text)
        size += len(text)
        if size >= CHUNK:
            yield held
            held, size = [], 0
    if held:
        yield held


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line with a word, lines in each text, and characters in each line.

    A text without words has one line, of zeros.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate(([0], ends[:-1] + 1))
    counts = np.array([np.add.reduceat(kind[data], starts, dtype=np.int64) for kind in _COUNTED], float)
    own, document = [], []
    for i, text in enumerate(texts):
        earlier: set[bytes] = set()
        for line in text.split(b"\n"):
            words = line.split()
            own.append((len(words), len({*words}), line in earlier))
            document.append(i)
            earlier.add(line)
    words, distinct, again = np.array(own, float).T
    chars, upper, lower, symbols, calls, stops, digits = counts
    some, letters = np.maximum(words, 1), np.maximum(upper + lower, 1)
    table = np.column_stack((
        np.log1p(words), chars / some, distinct / some, again, upper / letters, symbols / some, calls / some, stops / some, digits / np.maximum(chars, 1)
    ))
    keep = words > 0
    held = np.bincount(np.array(document)[keep], minlength=len(texts))
    table, chars = table[keep], chars[keep]
    blank = np.flatnonzero(held == 0)
    at = np.cumsum(held)[blank]
    table, chars, held = np.insert(table, at, 0, axis=0), np.insert(chars, at, 1), np.maximum(held, 1)
    first = np.cumsum(held) - held
    before, after = np.roll(table, 1, axis=0), np.roll(table, -1, axis=0)
    before[first], after[first + held - 1] = 0, 0
    return np.hstack((table, before, after)), held, chars


def learn_lines(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS, lines: int = ALL_TRAINING_LINES) -> LineChain:
    """A model of good and bad lines, each labelled as its document is.

    labels: doc_id and good (0 or 1); null labels are ignored. Of more than
    about `most` labelled documents those of the smallest hashes are taken, and of
    each at most its share of `lines`. Without any, or with one kind only, the
    model calls all lines good or that kind.
    """
    share = max(1, lines // most)

    @F.arrow_udf("binary")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([line_features([t])[0][:share].astype(np.float32).tobytes() for t in texts.cast(pa.binary()).to_pylist()], pa.binary())

    some = labels.where("good is not null").groupBy("doc_id").agg(F.min("good").alias("good"))
    some = smallest_hashes(some, ["doc_id"], most)
    rows = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select(measured(whole_text()).alias("lines"), "good").collect()
    width = len(line_features([b""])[0][0])
    tables = [np.frombuffer(r.lines, np.float32).reshape(-1, width).astype(float) for r in rows] or [np.zeros((1, width))]
    states = np.concatenate([np.full(len(t), r.good, np.int64) for t, r in zip(tables, rows)] or [np.ones(1, np.int64)])
    counts = [min(TRAINING_LINES, len(t) - at) for t in tables for at in range(0, len(t), TRAINING_LINES)]
    return fit_chain(np.concatenate(tables), states, np.array(counts))


def good_share(text: Column, model: LineChain) -> Column:
    """Mean probability of a good line in whole texts, weighted by the characters of lines."""

    @F.arrow_udf("double")
    def share(texts: pa.Array) -> pa.Array:
        parts = [np.zeros(0)]
        for part in _chunks(texts):
            table, counts, chars = line_features(part)
            first = np.cumsum(counts) - counts
            parts.append(np.add.reduceat(good_marginals(model, table, counts) * chars, first) / np.add.reduceat(chars, first))
        return pa.array(np.clip(np.concatenate(parts), 0, 1))

    return share(F.coalesce(text, F.lit("")))


def quality_scores(docs: DataFrame, model: LineChain, threshold: float = 0.3) -> DataFrame:
    """doc_id, score (0 to 1, higher is better) and predicted (1 from the threshold on) of each row of docs.

    Null counts as empty; a text without words is scored as one empty line.
    Other columns are ignored; an empty table gives an empty result.
    """
    scored = docs.select("doc_id", good_share(whole_text(), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a run of three words found twice or more, first run included."""
    runs = list(zip(words, words[1:], words[2:]))
    seen = Counter(runs)
    if len(seen) == len(runs):
        return 0
    again = np.fromiter((seen[r] > 1 for r in runs), bool, len(runs))
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(runs)] |= again
    return int(covered.sum())


_RULES = "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,base_failed:boolean,kept:boolean>"


def rule_verdict(text: Column, model: LineChain, min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """What the quality rules measure of whole texts and whether they keep them, as a struct."""

    @F.arrow_udf(_RULES)
    def judged(texts: pa.Array) -> pa.Array:
        rows = [np.zeros((0, 5), np.int64)]
        content = [np.zeros(0)]
        for part in _chunks(texts):
            table, counts, chars = line_features(part)
            first = np.cumsum(counts) - counts
            content.append(np.add.reduceat(best_states(model, table, counts) * chars, first) / np.add.reduceat(chars, first))
            for text in part:
                words, data = text.split(), np.frombuffer(text, np.uint8)
                lines = [line for line in text.split(b"\n") if line.strip()]
                rows.append([[
                    len(words), np.count_nonzero(_COUNTED[0][data]), np.count_nonzero(_COUNTED[3][data]),
                    len(lines) - len({*lines}), repeated_words(words),
                ]])
        n = np.concatenate(rows)
        failed = (n[:, 0] < min_words) | (100 * n[:, 4] > max_repeat_percent * n[:, 0])
        kept = ~failed & (np.concatenate(content) >= CONTENT_SHARE)
        names = [x.split(":")[0] for x in _RULES[7:-1].split(",")]
        return pa.StructArray.from_arrays([*map(pa.array, n.T), pa.array(failed), pa.array(kept)], names)

    return judged(F.coalesce(text, F.lit("")))


def quality_rules(docs: DataFrame, model: LineChain) -> DataFrame:
    """The measures and the verdict of the quality rules for each row of docs.

    A document fails at once with fewer than 50 words, or if over half of them
    stand in repeated runs of three; else it is kept when at least half of its
    characters are in lines labelled as content. Null counts as empty, and empty
    texts fail. Other columns are ignored; an empty table gives an empty result.
    """
    return docs.select("doc_id", rule_verdict(whole_text(), model).alias("rules")).select("doc_id", "rules.*")


def keep_good_documents(docs: DataFrame, model: LineChain) -> DataFrame:
    """docs without the documents that the quality rules reject."""
    return docs.where(rule_verdict(whole_text(), model)["kept"])
