"""Listed rules, host words and the address classifier, on made-up addresses."""

import itertools
import math

import pytest
from pyspark.sql import functions as F

from logpulse.llm.urls import judge_urls, word_frequencies, word_splitter

RULES = {"org/": "allow", "example.org/es/": "block", "com/fr/": "allow"}
COUNTS = {"garden": 50, "paper": 40, "street": 30, "market": 30, "the": 90, "win": 5}


def test_names_are_cut_into_their_likeliest_words():
    split = word_splitter(COUNTS)
    assert split("gardenpaper") == ["garden", "paper"] and split("thegardenxqz") == ["the", "garden", "xqz"] and split("") == []


def test_rules_come_first_and_the_model_judges_the_rest(spark):
    urls = ["http://a.EXAMPLE.org/es/1?x", "https://example.org/en/", "http://notexample.org/es/", "http://x.com/fr/a#b", "http://x.com/fr", None,
            "no address", "http://org", "http://bestcasinowin.net/a", "//", "x://y?z://q/r"]
    more = [f"http://{'casino' if i % 5 == 0 else 'paper'}{'win' if i % 5 == 0 else 'garden'}{i}.net/p/{i}" for i in range(100)]
    pages = spark.createDataFrame([(i, u, "h", "r") for i, u in enumerate(urls + more)], "page_id bigint, url string, host string, rule string")
    rows = {r.page_id: r for r in judge_urls(pages, RULES, COUNTS).collect()}
    assert [rows[i].rule for i in range(9)] == ["example.org/es/", "org/", "org/", "com/fr/", None, None, None, None, None]
    assert [rows[i].verdict for i in (0, 1, 2, 3, 5, 8)] == ["block", "allow", "allow", "allow", "allow", "block"]
    assert [(rows[i].host, rows[i].path) for i in (0, 3, 5, 6, 7, 10)] == [("a.example.org", "/es/1"), ("x.com", "/fr/a"), ("", ""), ("", ""), ("org", ""), ("y", "")]
    assert all((rows[len(urls) + i].verdict == "block") == (i % 5 == 0) for i in range(100))
    assert judge_urls(pages.limit(0), RULES, {}).count() == 0
    assert {r.verdict for r in judge_urls(pages.where("url is null"), RULES, {}).collect()} == {"allow"}


def test_a_rare_word_keeps_its_host_whole_in_a_large_table(spark):
    title = F.when(F.col("id") == 0, "alphabet").when(F.col("id") < 100, "alpha").when(F.col("id") < 200, "bet").otherwise("garden")
    titles = spark.range(300_000).select(title.alias("title"))
    urls = ["http://alphabet.com/"] * 5 + ["http://betpoker.net/"] * 5 + ["http://garden.com/"] * 5
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    rows = judge_urls(pages, RULES, word_frequencies(F.col("title"), titles)).collect()
    assert all((r.verdict == "block") == (r.host == "betpoker.net") for r in rows)


def test_splits_cost_as_little_as_the_best_of_all_splits():
    counts = {"a": 9, "ab": 4, "abc": 2, "bc": 6, "ca": 3, "cab": 1, "b": 1}
    total = math.log(sum(counts.values()) + 1)

    def cost(parts):
        """Known words by frequency, other letters one by one."""
        return sum(total - math.log(counts[p]) if p in counts else (total + 3) * len(p) for p in parts)

    split = word_splitter(counts)
    for letters in itertools.product("abcd", repeat=6):
        name = "".join(letters)
        ways = ([name[a:b] for a, b in itertools.pairwise((0, *cuts, 6))] for n in range(6) for cuts in itertools.combinations(range(1, 6), n))
        parts = split(name)
        assert "".join(parts) == name and cost(parts) == pytest.approx(min(map(cost, ways)))


def test_words_of_any_script_are_counted_whole(spark):
    titles = spark.createDataFrame([("Gefühl, gefühl x 漢字",), ("b" * 63 + " " + "c" * 64,), ("d" * 1_000_000,), (None,)], "title string")
    assert {tuple(r) for r in word_frequencies(F.col("title"), titles).collect()} == {("gefühl", 2), ("漢字", 1), ("b" * 63, 1)}


def test_labelled_addresses_teach_words_that_no_list_has(spark):
    """Made-up hosts, of which those that sell paper are unwanted and those with a listed word are not."""
    words = ["garden", "street", "market", "casino"]
    urls = [(f"https://{word}{'paper' if i % 3 == 0 else 'the'}{i}.net/{i}", int(i % 3 == 0)) for i in range(60) for word in words]
    labelled = spark.createDataFrame(urls[:160] + [("http://x.net/", None), (None, 0)], "url string, unwanted int")
    pages = spark.createDataFrame([(i, url) for i, (url, _) in enumerate(urls[160:] + [("http://" + "z" * 100_000 + ".net/" + "y" * 100_000, 0)])], "page_id bigint, url string")
    verdicts = {r.page_id: r.verdict for r in judge_urls(pages, RULES, COUNTS, labelled).collect()}
    assert len(verdicts) == 81 and all(verdicts[i] == ("block" if unwanted else "allow") for i, (_, unwanted) in enumerate(urls[160:]))
