"""SimHash fingerprints and groups against a direct computation over all pairs."""

import random
import time

import numpy as np
import xxhash
from rows import odd_texts, prose, table

from logpulse.llm.exact import drop_exact_duplicates
from logpulse.llm.components import connected_roots
from logpulse.llm.simhash import close_groups, drop_near_duplicates, fingerprint, simhash_groups, similar_fingerprints


def plain_fingerprint(text, width=4):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits=4):
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i in range(len(prints)):
            for j in range(i):
                if root[i] != root[j] and (prints[i] ^ prints[j]).bit_count() <= max_bits:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


def test_groups_equal_those_of_all_pairs(spark):
    texts = odd_texts()
    found = {r.doc_id: r for r in simhash_groups(table(spark, texts)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [int(found[i].fingerprint, 16) for i in range(len(texts))] == prints
    assert [found[i].component_id for i in range(len(texts))] == plain_groups(prints)
    assert {found[i].component_id for i in range(3)} == {0}  # texts without words


def test_index_finds_every_close_pair(spark):
    pick = random.Random(5)
    centres = [pick.getrandbits(64) for _ in range(60)]
    prints = sorted({c ^ sum({1 << pick.randrange(64) for _ in range(pick.randrange(5))}) for c in centres for _ in range(12)})
    rows = [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)]
    links = similar_fingerprints(spark.createDataFrame(rows, "print bigint, id bigint"), 4)
    roots = {r.node: r.root for r in connected_roots(links).collect()}
    assert [roots.get(i, i) for i in range(len(prints))] == plain_groups(prints)


def test_nodes_are_searched_apart():
    prints = np.array([1, 3, 1, 3, 1 << 60], np.uint64)
    assert close_groups(np.array([0, 0, 1, 1, 1]), prints, 1).tolist() == [0, 0, 2, 2, 4]


def test_components_of_a_long_chain(spark):
    chain = list(range(50))
    random.Random(3).shuffle(chain)
    pairs = spark.createDataFrame([*zip(chain, chain[1:]), (7, 7), (100, 90), (None, 3)], "a bigint, b bigint")
    assert {r.node: r.root for r in connected_roots(pairs).collect()} == {**dict.fromkeys(range(1, 50), 0), 100: 90}


def test_one_document_of_each_group_stays(spark):
    docs = table(spark, odd_texts())
    kept = drop_near_duplicates(docs)
    groups = {r.component_id for r in simhash_groups(docs).collect()}
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(groups)


def test_empty_table_and_short_texts(spark):
    assert simhash_groups(table(spark, [])).count() == 0
    assert fingerprint(b"") == 0 and fingerprint(b"A b") == fingerprint(b" a\tB ")


def test_missing_and_repeated_ids(spark):
    near = prose(3, 400)
    rows = [(None, near + " a"), (None, "alone"), (5, near), (5, near), (7, near + " b"), (8, "other"), (None, "other")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = sorted((str(r.doc_id), str(r.component_id)) for r in simhash_groups(docs).collect())
    assert found.count(("5", "5")) == 2 and ("7", "5") in found and ("None", "8") in found and ("None", "None") in found
    kept = [str(r.doc_id) for r in drop_near_duplicates(docs).collect()]
    assert sorted(kept) == ["5", "8", "None", "None", "None"]
    assert sorted(str(r.doc_id) for r in drop_exact_duplicates(docs).collect()) == ["5", "7", "8", "None", "None", "None"]


def test_a_large_group_is_not_compared_pair_by_pair():
    """Fingerprints that differ from one centre in up to three bits are all linked."""
    def seconds(size):
        bits = np.random.default_rng(1).integers(0, 64, (size, 3)).astype(np.uint64)
        prints = np.unique(np.bitwise_or.reduce(np.uint64(1) << bits, axis=1))
        start = time.perf_counter()
        assert not close_groups(np.zeros(len(prints), np.int64), prints, 6).any()
        return (time.perf_counter() - start) / len(prints)

    seconds(1_000)
    assert seconds(30_000) < 4 * seconds(8_000)
