"""Small made-up documents for the text operators, odd ones among them."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size bigint, digest string, print string, toxic int, good int, _times int, score double"
WORDS = "river stone light garden window paper music winter road bridge cloud market letter silver forest harbour".split()


def prose(seed: int, words: int) -> str:
    """Made-up text of so many words, with a line break here and there."""
    pick = random.Random(seed)
    return "".join(pick.choice(WORDS) + str(pick.randrange(50)) + pick.choice([" ", " ", " ", "\n"]) for _ in range(words))


def table(spark: SparkSession, texts: list) -> DataFrame:
    """Documents numbered from 0, in sources of unequal size, with extra columns whose names the operators use too."""
    rows = [(i, t, None, None if i % 11 == 10 else f"s{min(i % 7, 3)}", None, -1, "x", "y", 7, 7, 7, 7.0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list:
    """Null, empty, blank, tiny, very long and repeated texts, with bytes and letters of all kinds."""
    long = prose(1, 30_000)
    copies = [prose(2, 80)] * 40
    near = [prose(3, 400) + f"end{i}" for i in range(30)]
    odd = [None, "", " \t\n", "one", "one two three", "ÀÉ ﬁ 漢字 🙂  x", "\x00\x1f a\rb\x0bc", "a" * 5_000, "THE the The tHe", long, long + " "]
    return odd + copies + near + [prose(i, 20 + i) for i in range(10, 60)] + [prose(2, 80).replace(" ", "  ")]
