import random

import numpy as np
import pytest

from lakestrata.llm import near_duplicates as operator
from lakestrata.llm.components import connected_components
from lakestrata.llm.near_duplicates import near_duplicates, similar_groups, without_near_duplicates


def shingles(text):
    found = (text or "").lower().split()
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def brute(rows):
    sets = [shingles(text) for _, text in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), least[find(i)], doc_id == least[find(i)]) for i, (doc_id, _) in enumerate(rows))


def made_up_rows():
    # Made-up word salad: chains of edits, copies, short texts and texts without words.
    pick = random.Random(11)
    rows = []
    for _ in range(12):
        text = [f"w{pick.randrange(500)}" for _ in range(pick.choice([3, 5, 8, 30, 120, 400]))]
        for _ in range(pick.randrange(1, 14)):
            rows.append(" ".join(text))
            text = list(text)
            for _ in range(pick.choice([0, 1, 1, 2])):
                text[pick.randrange(len(text))] = f"x{pick.randrange(500)}"
    rows += ["", None, " \n", "one", "One", "one two", "A b c d e f " * 3000, "a b c d e f " * 3000]
    pick.shuffle(rows)
    return [(k * 3 % 1009, text) for k, text in enumerate(rows)]


@pytest.mark.parametrize("block", [500, 3])
def test_components_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(operator, "BLOCK_DOCS", block)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, True) for r in rows], "doc_id bigint, text string, kept boolean")
    assert sorted(map(tuple, near_duplicates(docs).collect())) == brute(rows)
    left = without_near_duplicates(docs)
    assert left.schema == docs.schema
    assert sorted(r.doc_id for r in left.collect()) == [d for d, _, _, kept in brute(rows) if kept]


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "a b"), (None, "a b"), (None, "c"), (3, None), (3, None)], "doc_id int, text string")
    found = sorted(map(str, map(tuple, near_duplicates(docs).collect())))
    want = [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (3, 0, 3, True), (None, 1, 1, False), (None, 1, None, True)]
    assert found == sorted(map(str, want))
    assert sorted(map(str, map(tuple, without_near_duplicates(docs).collect()))) == sorted(map(str, [(1, "a b"), (3, None), (3, None), (None, "a b"), (None, "c")]))
    assert near_duplicates(docs.limit(0)).count() == 0


def test_large_group_has_all_links():
    pick = np.random.default_rng(2)
    base = pick.integers(1, 1 << 63, 200, dtype=np.uint64)
    sets = [np.sort(np.concatenate((pick.choice(base, 200 - k, replace=False), pick.integers(1, 1 << 63, k, dtype=np.uint64)))) for k in pick.integers(0, 60, 300)]
    linked = {i: {j for j, b in enumerate(sets) if 100 * len(np.intersect1d(a, b)) >= 85 * len(np.union1d(a, b))} for i, a in enumerate(sets)}
    groups = {int(i): set(map(int, group)) for group in similar_groups(sets, 85) for i in group}
    for i, near in linked.items():
        assert near <= groups.get(i, {i})


def test_components_of_a_long_path(spark):
    edges = spark.range(300).selectExpr("id * 5 % 301 as a", "(id + 1) * 5 % 301 as b").union(spark.createDataFrame([(900, 901), (5, 5), (None, 3)], "a bigint, b bigint"))
    found = {r.node: r.root for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(1, 301), 0), 901: 900}
