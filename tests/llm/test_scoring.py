import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lakestrata.llm import scoring
from lakestrata.llm.scoring import score_texts


def tokens(text):
    return [*re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


@pytest.mark.parametrize("filter_bytes", [scoring.FILTER_BYTES, 30_000])
def test_base_scores_are_exact_and_the_model_is_better(spark, filter_bytes):
    # Made-up sentences in which some words follow each other more often than chance has it.
    pick = random.Random(12)
    after = {w: pick.sample(range(200), 4) for w in range(200)}

    def sentence(n):
        w, out = pick.randrange(200), []
        for _ in range(n):
            w = pick.choice(after[w]) if pick.random() < 0.8 else pick.randrange(200)
            out.append(f"É{w}a" if w % 2 else f"B{w}")
        return " ".join(out)

    rows = [(k, sentence(pick.choice([1, 20, 80]))) for k in range(900)] + [(900, None), (901, ""), (902, "new words"), (902, "new words"), (903, "b2 " * 20000)]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id int, text string, score double")
    counts = Counter(t for k, text in rows if k % 3 for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    found = score_texts(docs, docs.where("doc_id % 3 > 0"), filter_bytes=filter_bytes, segment_bits=30_000).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for r in found:
        own = tokens(texts[r.doc_id])
        base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert r.base_score == pytest.approx(base)
    gain = [(r.score - r.base_score) / r.n_tokens for r in found if r.doc_id % 3 == 0 and r.doc_id < 900 and r.n_tokens > 20]
    assert np.mean(gain) > 0.3


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    row = score_texts(docs, docs.limit(0)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)
    assert score_texts(docs.limit(0), docs).count() == 0


def test_a_filter_in_parts_gives_the_same_scores(spark):
    # Made-up words, each in two documents, that fill more than one segment of the filter.
    docs = spark.range(300).selectExpr("id as doc_id", "array_join(transform(sequence(1, 400), x -> concat(id div 2, 'w', x)), ' ') as text")
    whole, dealt = ({r.doc_id: r.score for r in score_texts(docs, docs, filter_bytes=size).collect()} for size in (1 << 20, scoring.SEGMENT // 8))
    assert len(whole) == 300 and whole == dealt


def test_words_and_pairs_seen_once_count(spark):
    docs = spark.createDataFrame([(1, "ann saw bob"), (2, "bob ann saw")], "doc_id bigint, text string")
    found = {r.doc_id: r.score for r in score_texts(docs, docs.where("doc_id = 1")).collect()}
    # Four tokens with the end, all different. Of the other text's pairs only one was seen.
    seen, new = (math.log10((n + scoring.WEIGHT * 2 / 9) / (1 + scoring.WEIGHT)) for n in (1, 0))
    assert found == {1: pytest.approx(4 * seen), 2: pytest.approx(seen + 3 * new)}


def sums(docs, rank):
    """For words of several frequencies, the sum of the probabilities of all tokens after them."""
    counts = Counter(t for r in docs.select("text").collect() for t in tokens(r.text))
    vocabulary = sorted((w for w in counts if w), key=lambda w: (counts[w], w))
    filters = scoring._segments(docs, 3, scoring.FIRST_PROBES)
    part = scoring._part(filters, 3, 0, 3, scoring.FIRST_PROBES)
    false = len(counts) * filters.agg({"false_rate": "avg"}).first()[0]
    out = []
    for v in (vocabulary[int(k * (len(vocabulary) - 1))] for k in rank):
        word, pair, first = scoring._tokens(pa.array([v, *(f"{v} {w}" for w in vocabulary)]))
        log = scoring._log_probabilities(part.word_counts(word), part.levels(pair), first, sum(counts.values()) + len(counts), false)
        out.append(float((10 ** log[first[:-1] + 1]).sum()))
    return out


def test_probabilities_after_a_word_add_up_to_one(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    assert sums(docs, [0, 0.3, 0.6, 0.9, 0.99, 0.999, 1]) == pytest.approx([1] * 7, abs=0.04)
