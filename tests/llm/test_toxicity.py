"""Toxicity on made-up insults: held-out documents, texts of all kinds, and missing labels."""

import random
import re

import pytest
from rows import odd_texts, prose, table

from logpulse.llm.toxicity import ADDRESSED, text_features, toxicity_scores


def test_held_out_documents(spark):
    pick, texts = random.Random(8), []
    for i in range(600):
        words = prose(i, 60).split(" ")
        if i % 4 == 0:  # "grumbel" stands for an insult that only the labels give away
            words.insert(pick.randrange(len(words)), pick.choice(["you idiot", "grumbel", "worthless"]))
        texts.append(" ".join(words))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(401, None)], "doc_id bigint, toxic int")
    rows = {r.doc_id: r for r in toxicity_scores(table(spark, texts + odd_texts()), labels).collect()}
    assert len(rows) == len(texts + odd_texts()) and all(0 <= r.score <= 1 for r in rows.values())
    assert sum(rows[i].predicted == (i % 4 == 0) for i in range(400, 600)) >= 195
    assert toxicity_scores(table(spark, []), labels).count() == 0


def test_labels_of_one_kind_or_none(spark):
    for rows, score in (([], 0.0), ([(0, 1), (1, 1)], 1.0)):
        labels = spark.createDataFrame(rows, "doc_id bigint, toxic int")
        assert {r.score for r in toxicity_scores(table(spark, ["a", None, "b"]), labels).collect()} == {score}


def test_features_see_disguises_and_address():
    lexicon = frozenset([b"idiot"])
    plain, hidden, none = (text_features(t, lexicon) for t in (b"You IDIOT!", b"an 1d10t there", b""))
    assert plain[0] == 1 and plain[3] > 0 and hidden[0] == 0 and hidden[-1] > 0 and none == [0.0] * 9


def test_typographic_marks_are_no_letters():
    """Made-up insults next to curly quotes, an ellipsis and a no-break space."""
    for text in ("you \u201cidiot\u201d", "you idiot\u2026", "tu idiot\u00a0!"):
        found = text_features(text.encode(), frozenset([b"idiot"]))
        assert found[0] == 1 and found[3] > 0
    assert text_features("un crétin".encode(), frozenset(["crétin".encode()]))[0] == 1


def plain_features(text, lexicon):
    """The same features, counted letter by letter and word by word."""
    def words_of(x):
        return re.findall(r"[^\W\d_]+", x)

    def number(characters):
        return sum(text.count(c) for c in characters)

    words, upper, lower = words_of(text.lower()), number("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), number("abcdefghijklmnopqrstuvwxyz")
    found = [i for i, w in enumerate(words) if w in lexicon]
    near = [i for i in found if any(abs(i - j) <= 5 and w in ADDRESSED for j, w in enumerate(words))]
    clear = "".join(dict(zip("013457@$!", "oieastasi")).get(c, c) for c in text.lower())
    hidden = sum(w in lexicon for w in words_of(clear)) - len(found)
    rates = [len(near), number("!?"), number(".,;:"), number("*#$%&@0134578"), max(0, hidden)]
    near, calls, stops, signs, hidden = (100 * n / max(1, len(words)) for n in rates)
    return [len(found), 100 * len(found) / max(1, len(words)), len({words[i] for i in found}), near, upper / max(1, upper + lower), calls, stops, signs, hidden]


def test_features_equal_plain_counts():
    """Made-up insults, plain and disguised, among words and marks."""
    pick, lexicon = random.Random(6), ["idiot", "crétin", "trash"]
    parts = ["you", "TU", "Idiot", "1d10t", "crétin!", "tr@sh", "trash", "paper,", "漢字", "a_b", "it's", "*** ", "\n", "Garden?", "42", "\u00a0"]
    for n in range(60):
        text = " ".join(pick.choices(parts, k=n))
        assert text_features(text.encode(), frozenset(w.encode() for w in lexicon)) == pytest.approx(plain_features(text, lexicon))
