import random
import re
from collections import Counter
from zlib import crc32

import pytest

from lakestrata.llm.spelling import count_words, spelling_variants

LETTERS = "abéx"


def one_error_apart(word):
    splits = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    near = {a + b[1:] for a, b in splits if b} | {a + c + b for a, b in splits for c in LETTERS} | {a + c + b[1:] for a, b in splits if b for c in LETTERS}
    return near - {word}


def expected(counts):
    near = {w: sorted(one_error_apart(w) & counts.keys(), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: v[0] if v and counts[v[0]] >= 2 * counts[w] else None for w, v in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


@pytest.mark.parametrize("block_words", [20_000, 40])
def test_variants_equal_a_comparison_of_all_words(spark, block_words):
    pick = random.Random(3)
    counts = {"".join(pick.choices("abé", k=pick.randrange(5, 9))): pick.randrange(1, 300) for _ in range(1500)}
    counts |= {"x" * k: 2**k for k in range(5, 12)} | {"b" * 4000: 3, "b" * 4001: 9}
    words = spark.createDataFrame([(n, w, "x") for w, n in counts.items()], "n bigint, word string, form string")
    found = {r.word: tuple(r)[1:] for r in spelling_variants(words, 3, block_words).collect()}
    assert found == expected({w: n for w, n in counts.items() if n >= 3})
    assert found["xxxxx"][1] == "x" * 11


def test_words_are_counted_with_repeatable_noise(spark):
    texts = ["Héllo hello HELLO, abcd naïve-naïve", None, "", "ÉTUDE étude", "strasse straße_x " * 50, "word1words", "x" * 100_000]
    pick = random.Random(5)
    texts += [" ".join("".join(pick.choices("abcdeé", k=pick.randrange(3, 8))) for _ in range(500)) for _ in range(20)]
    rows = [(k * 11, text) for k, text in enumerate(texts)] * 2
    for one_in in (None, 7):
        counts = Counter()
        for doc_id, text in rows:
            for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
                run = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
                h = crc32(f"{doc_id}:{run}".encode())
                if one_in and h % one_in == 0:
                    run = run[: h % len(run)] + run[h % len(run) + 1 :]
                counts[run] += len(run) >= 5
        found = {r.word: r.n for r in count_words(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3), one_in).collect()}
        assert found == {w: n for w, n in counts.items() if n}


def test_no_words(spark):
    none = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id bigint, text string")
    assert spelling_variants(count_words(none)).count() == 0
    alone = spark.createDataFrame([("alone", 5)], "word string, n bigint")
    assert [tuple(r) for r in spelling_variants(alone).collect()] == [("alone", None, "alone", 5, 0, None)]
