import random
import re

import pytest

from lakestrata.llm.decontamination import benchmark_overlap, remove_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def tokens(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, width):
    doc, hit, names = tokens(text), set(), set()
    for name, item in items:
        item = tokens(item)
        n = min(width, len(item))
        for i in range(len(item) - n + 1 if item else 0):
            for j in range(len(doc) - n + 1):
                if doc[j : j + n] == item[i : i + n]:
                    hit |= set(range(j, j + n))
                    names |= {str(name)} if name is not None else set()
    return len(doc), len(hit), sorted(names)


@pytest.mark.parametrize("block_chars", [10**6, 60])
def test_overlap_equals_brute_force(spark, block_chars):
    # Made-up word salad over few words, so that partial and overlapping matches abound.
    pick = random.Random(5)
    salad = lambda n: "".join(pick.choice(["a", "B", "é", "a1", "zz"]) + pick.choice([" ", ", ", "\n"]) for _ in range(n))
    items = [(k % 9, salad(pick.choice([0, 1, 3, 4, 5, 9]))) for k in range(12)] + [(None, "q r s t"), (77, None), (3, "q r s t u")]
    docs = [(k, salad(pick.choice([0, 2, 5, 30, 80]))) for k in range(40)] + [(None, "Q-r.s t u"), (40, None), (1, "zz"), (1, "zz"), (50, "x " * 5000 + items[3][1])]
    found = benchmark_overlap(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id bigint, text string, items string"),
        spark.createDataFrame(items, "item_id bigint, text string"),
        4,
        block_chars,
    )
    want = [(d, *brute(t, items, 4)) for d, t in docs]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, want))


def test_removal_cuts_only_the_passage(spark):
    item = "one two three four five"
    rows = [(1, "Before. One two, three four FIVE. after it all here", "x"), (2, "one two three four five six", "x"), (3, "one two three", "x"), (4, None, None), (5, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, hits string")
    left = remove_overlap(docs, spark.createDataFrame([(1, item)], "item_id bigint, text string"), width=4)
    assert left.schema == docs.schema
    assert sorted(map(tuple, left.collect())) == [(1, "Before. after it all here", "x"), rows[2], rows[3], rows[4]]


@pytest.mark.parametrize("block_chars", [10**6, 12])
def test_coverage_counts_the_words_of_all_items(spark, block_chars):
    items = spark.createDataFrame([(1, "a1 a2 a3 a4"), (2, "b1 b2 b3 b4"), (3, "c1 c2 c3 c4"), (4, "x y z w")], "item_id bigint, text string")
    rows = [(1, "a1 a2 a3 a4 and b1 b2 b3 b4 or six more"), (2, "c1 c2 c3 c4 is all there is here"), (3, "x y a1 a2 a3 a4 z w but much more follows after it")]
    left = remove_overlap(spark.createDataFrame(rows, "doc_id bigint, text string"), items, width=4, block_chars=block_chars)
    assert sorted(map(tuple, left.collect())) == [(2, "is all there is here"), (3, "x y z w but much more follows after it")]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id bigint, text string"), spark.createDataFrame([], "item_id bigint, text string")
    assert benchmark_overlap(docs, items).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    assert [tuple(r) for r in benchmark_overlap(one, items).collect()] == [(1, 2, 0, [])]
