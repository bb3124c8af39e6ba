"""Secret scan on made-up credentials and look-alikes."""

import hashlib

from rows import odd_texts, prose, table

from logpulse.llm.common import words_inside
from logpulse.llm.secrets import candidate_spans, dictionary_coverage, scan_secrets


def made_up(i):
    """A made-up credential, digest, number or id inside prose."""
    value = hashlib.sha256(str(i).encode()).hexdigest()
    form = ['api_key = "{}"', "sha256: {}", "call {}", 'token="{}"'][i % 4]
    return f"{prose(i, 10)} {form.format(str(10**18 + i) if i % 4 == 2 else value[:40])} {prose(i + 1, 10)}"


def test_credentials_are_told_from_look_alikes(spark):
    texts = [made_up(i) for i in range(400)]
    rows = scan_secrets(table(spark, texts + odd_texts())).where("doc_id < 400").collect()
    assert {r.doc_id for r in rows} == set(range(400))
    assert all(r.is_secret == (r.doc_id % 4 in (0, 3)) for r in rows)
    assert all(texts[r.doc_id][r.start : r.start + r.length].isalnum() for r in rows)


def test_reviewed_findings_decide(spark):
    docs = table(spark, [made_up(i) for i in range(200)])
    found = scan_secrets(docs).collect()
    reviewed = spark.createDataFrame([(r.doc_id, r.start, int(r.doc_id % 4 == 1)) for r in found if r.doc_id < 150], "doc_id bigint, start bigint, secret int")
    assert all(r.is_secret == (r.doc_id % 4 == 1) for r in scan_secrets(docs, reviewed).collect())


def test_values_given_to_a_name_are_candidates_of_their_own():
    """Made-up credentials: after a name and an equals sign, short ones, and ones without a digit."""
    key = "9f8e7d6c5b4a39281706f5e4"
    texts = {
        f"API_KEY={key}": key, f"http://x.org/?token={key}&page=1": key, 'password = "hunter2-Xy9"': "hunter2-Xy9",
        'secret: "abcdEFghIJklMNopQRst"': "abcdEFghIJklMNopQRst", '{"pwd": "p@ss w!", "n": 1}': "p@ss w!", 'api_key = token = "abc"': "abc",
    }
    for text, value in texts.items():
        assert [(text[a:b], named) for a, b, named in candidate_spans(text)] == [(value, True)]
    assert candidate_spans("password = input") == [(11, 16, False)]
    text = f"the secret garden, COMMIT={key}"
    assert [(text[a:b], named) for a, b, named in candidate_spans(text)] == [("garden", False), (key, False)]


def test_assigned_and_short_credentials_are_found(spark):
    """Made-up credentials and digests in the same form."""
    texts = []
    for i in range(400):
        value = hashlib.sha256(str(i).encode()).hexdigest()
        form = [f"API_KEY={value[:40]}", f"COMMIT={value[:40]}", f'password = "{value[:9]}-Xy"', f"call {10**18 + i}"][i % 4]
        texts.append(f"{prose(i, 10)} {form} {prose(i + 1, 10)}")
    rows = scan_secrets(table(spark, texts)).collect()
    assert len(rows) == 400 and all(r.is_secret == (r.doc_id % 2 == 0) for r in rows)


def test_nothing_to_find(spark):
    assert scan_secrets(table(spark, [])).count() == 0
    assert scan_secrets(table(spark, [None, "", "word"])).count() == 0


def test_unseen_findings_are_judged_by_shape_and_neighbours(spark):
    """Made-up long file names and keys; reviewers saw the first half only."""
    texts = []
    for i in range(400):
        key = hashlib.sha256(str(i).encode()).hexdigest()[:32]
        path = f"/srv/{prose(i, 3).split()[0]}/garden-window-{i}.letter"
        texts.append(f"{prose(i, 12)} value {key if i % 2 else path} {prose(i + 1, 5)} garden window letter ")
    docs = table(spark, texts)
    reviewed = spark.createDataFrame([(r.doc_id, r.start, r.doc_id % 2) for r in scan_secrets(docs).collect() if r.doc_id < 200], "doc_id bigint, start bigint, secret int")
    rows = [r for r in scan_secrets(docs, reviewed).collect() if r.doc_id >= 200]
    assert len(rows) == 200 and sum(r.is_secret == (r.doc_id % 2 == 1) for r in rows) >= 196


def test_rare_words_are_found_inside_names(spark):
    counts = spark.createDataFrame([("river", 10**9), ("stone", 1), ("ton", 2)], "word string, times bigint")
    names = spark.createDataFrame([("riverstone",), ("xriver",), ("none",), ("",)], "name string")
    found = {r.name: {tuple(w) for w in r.words} for r in words_inside(names, counts, 3, 5).collect()}
    assert found == {"riverstone": {("river", 10**9), ("stone", 1), ("ton", 2)}, "xriver": {("river", 10**9)}}
    assert words_inside(names, counts.limit(0), 3, 5).count() == 0


def test_dictionary_coverage():
    words = frozenset(["garden", "gard", "window"])
    assert dictionary_coverage("Garden-window/12", words) == 12 / 16
    assert dictionary_coverage("f3a9gardx0", words) == 4 / 10
    assert dictionary_coverage("0123456789abcdef", words) == 0


def test_keys_without_a_name_are_found_and_plain_words_are_not(spark):
    """Made-up access keys in two public forms, digests, random strings and a word given to a credential's name."""
    texts = []
    for i in range(500):
        value = hashlib.sha256(str(i).encode()).hexdigest()
        form = [f"AKIA{value[:16].upper()}", f"ghp_{value[:36]}", "password = input", f"sha256: {value[:40]}", f'api_key = "{value[:30]}"'][i % 5]
        texts.append(f"{prose(i, 10)} {form} {prose(i + 1, 10)}")
    rows = scan_secrets(table(spark, texts)).collect()
    assert len(rows) == 500 and all(r.is_secret == (r.doc_id % 5 in (0, 1, 4)) for r in rows)


def test_long_runs_of_letters_are_looked_up_in_pieces(spark):
    word = "garden"
    texts = ["1" + "qx" * 2_500_000, "2" + "q" * 995 + word * 3 + "q" * 3_000, word]
    rows = {r.doc_id: r for r in scan_secrets(table(spark, texts)).collect()}
    assert {i: r.length for i, r in rows.items()} == {0: 5_000_001, 1: 4_014}
    assert dictionary_coverage(texts[1], frozenset([word])) >= 18 / 4_014
