"""Line labelling against sums over all labellings, the rules' measures, and learning from labels."""

import itertools
import re
from collections import Counter

import numpy as np
import pytest
from rows import odd_texts, prose, table

from logpulse.llm.chain import LineChain, best_states, fit_chain, good_marginals
from logpulse.llm.quality import keep_good_documents, learn_lines, line_features, quality_rules, quality_scores


def test_chain_equals_sums_over_all_labellings():
    rng = np.random.default_rng(4)
    counts = np.array([3, 1, 5, 2])
    features = rng.normal(size=(counts.sum(), 3))
    model = LineChain(np.zeros(3), np.ones(3), rng.normal(size=4), rng.normal(size=(2, 2)))
    emit, good, best, at = model.emissions(features), [], [], 0
    for n in counts:
        ways = list(itertools.product((0, 1), repeat=int(n)))
        scores = [sum(emit[at + i, s] for i, s in enumerate(w)) + sum(model.passing[a, b] for a, b in zip(w, w[1:])) for w in ways]
        share = np.exp(scores) / np.exp(scores).sum()
        good += list(share @ np.array(ways))
        best += ways[int(np.argmax(scores))]
        at += n
    assert good_marginals(model, features, counts) == pytest.approx(np.array(good))
    assert best_states(model, features, counts).tolist() == best


def test_chain_learns_states_and_how_long_they_last():
    rng = np.random.default_rng(5)
    states = np.repeat(rng.integers(0, 2, 300), 10)
    features = states[:, None] + rng.normal(size=(3000, 1))
    counts = np.full(30, 100)
    model = fit_chain(features[:1500], states[:1500], counts[:15])
    stay = 0.9 + 0.1 / 2  # a state lasts ten lines, and the next is the same half the time
    true = LineChain(np.zeros(1), np.ones(1), np.array([-0.5, 1.0]), np.log([[stay, 1 - stay], [1 - stay, stay]]))
    right = [(best_states(m, features[1500:], counts[15:]) == states[1500:]).mean() for m in (model, true)]
    alone = ((features[1500:, 0] > 0.5) == states[1500:]).mean()
    assert right[0] > right[1] - 0.02 > alone + 0.1


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(zip(words, words[1:], words[2:]))
    again = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len({*lines}), len(again), failed


def made_up_labels(spark):
    """Prose that is good, and shouted symbols that are not."""
    texts = [prose(i, 120) if i % 2 else re.sub(r"\s", "*** ", prose(i, 120).upper()) + "\n" for i in range(160)]
    labels = spark.createDataFrame([(i, i % 2 if i < 100 else None) for i in range(160)] + [(999, 1)], "doc_id bigint, good int")
    return texts, labels


def test_rules_and_scores(spark):
    texts, labels = made_up_labels(spark)
    model = learn_lines(table(spark, texts), labels)
    scores = {r.doc_id: r.score for r in quality_scores(table(spark, texts), model).collect()}
    assert all((scores[i] > 0.5) == (i % 2 == 1) for i in range(100, 160))
    mixed = odd_texts() + texts + ["a b c a b c\na b c\n\na b c\r\nx\nx", "# | <b> " * 9]
    for r in quality_rules(table(spark, mixed), model).collect():
        expected = plain_measures(mixed[r.doc_id])
        assert tuple(r)[1:7] == expected
        assert not (r.kept and r.base_failed)
    docs = table(spark, texts)
    kept = keep_good_documents(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(1, 160, 2))
    assert all(0 <= r.score <= 1 for r in quality_scores(table(spark, odd_texts()), model).collect())
    assert quality_rules(table(spark, []), model).count() == quality_scores(table(spark, []), model).count() == 0


def test_no_labels(spark):
    model = learn_lines(table(spark, ["a"]), spark.createDataFrame([], "doc_id bigint, good int"))
    assert quality_scores(table(spark, [prose(1, 90)]), model).first().predicted == 1


def test_texts_without_words_have_one_empty_line():
    features, counts, chars = line_features([b"", b"a b\n\nc", b" \n\t", b"d"])
    assert counts.tolist() == [1, 2, 1, 1] and chars.tolist() == [1, 2, 1, 1, 1]
    assert not features[0].any() and not features[3].any() and features[1].any()


def test_documents_are_judged_as_by_all_labellings_of_their_lines(spark):
    pick, width = np.random.default_rng(7), len(line_features([b""])[0][0])
    model = LineChain(np.zeros(width), np.ones(width), pick.normal(size=width + 1), pick.normal(size=(2, 2)))
    texts = ["\n".join(prose(10 * i + k, int(pick.integers(9, 40))).replace("\n", " ") + "!" * int(pick.integers(0, 90)) for k in range(2 + i % 4)) for i in range(40)]
    scores = {r.doc_id: r.score for r in quality_scores(table(spark, texts), model).collect()}
    rules = {r.doc_id: r for r in quality_rules(table(spark, texts), model).collect()}
    for i, text in enumerate(texts):
        sizes = np.array([len("".join(line.split())) for line in text.split("\n")])
        emit = model.emissions(line_features([text.encode()])[0])
        ways = np.array(list(itertools.product((0, 1), repeat=len(sizes))))
        logs = np.array([sum(emit[k, s] for k, s in enumerate(w)) + sum(model.passing[a, b] for a, b in zip(w, w[1:])) for w in ways])
        chances = np.exp(logs - logs.max())
        good = ways @ sizes / sizes.sum()
        assert scores[i] == pytest.approx(good @ chances / chances.sum())
        assert rules[i].kept == (not rules[i].base_failed and good[np.argmax(logs)] >= 0.5)
    assert len({r.kept for r in rules.values() if not r.base_failed}) == 2
