"""Toxicity scores from a lexicon whose terms are also found when misspelled or quoted.

The lexicon is learned from labelled documents: words, and beginnings of words,
that occur far more often in toxic ones. A trie holds the terms; a Levenshtein
automaton for one edit runs through it, worked out into a deterministic one as
words need it, and each distinct word of a batch passes once. Words of five or
more letters also count with one letter wrong, missing or too many, unless such
forms are common in clean documents; so do the words that a beginning was learned
from. A letter is a whole character, however many bytes it takes. A term between quotation marks weighs less
than one used outright.

Each document's score is the probability of the label given its terms. A text
without terms, also an empty or NULL one, gets the rate of toxic documents among
those without terms. Without toxic or without clean examples all scores are 0.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Hashable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.components import stored
from lakestrata.llm.lanes import Lanes
from lakestrata.llm.words import ALPHANUMERIC, flat, hashes, mixed, shingles, sliced, words

#: Labelled documents that the lexicon is learned from, at most, and its terms.
SAMPLE_ROWS, MOST_TERMS = 20_000, 2_000
STEMS = range(4, 9)
FUZZY_LENGTH = 5
#: Twice the log of how unlikely the most extreme of all candidate terms may be by accident.
LEAST_RATIO = 10.0
#: What a term's weight loses when it is misspelled.
MISSPELLED = 3.0
QUOTES = "[“”„«»‹›‘’]"
#: Words on either side in which quotation marks are looked for, and what a quoted term keeps of its weight.
WINDOW, QUOTED = 8, 0.25


class Term(NamedTuple):
    """``form`` is a word that begins with the stem ``text``, entered so that it is also found when misspelled."""

    text: str
    stem: bool
    weight: float
    fuzzy: float
    form: str = ""


class Lexicon(NamedTuple):
    terms: list[Term]
    prior: float
    without: float


def _plain(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.replace_substring_regex(texts.fill_null(""), QUOTES, '"'))


class Matcher:
    """Finds terms, exact and one edit away, in batches of texts."""

    def __init__(self, terms: list[Term]) -> None:
        self.terms = terms
        self.child: list[dict[int, int]] = [{}]
        self.word: dict[int, int] = {}
        self.stem: dict[int, int] = {}
        self.fuzzy: set[int] = set()
        #: Where one more character leads from a node, along terms that allow edits.
        self.onward: dict[int, set[int]] = {}
        for k, term in enumerate(terms):
            node, path = 0, [0]
            for character in term.form or term.text:
                begin = node
                for byte in character.encode():
                    if byte not in self.child[node]:
                        self.child[node][byte] = len(self.child)
                        self.child.append({})
                    node = self.child[node][byte]
                    path.append(node)
                if term.fuzzy > 0:
                    self.onward.setdefault(begin, set()).add(node)
            (self.stem if term.stem else self.word)[node] = k
            if term.fuzzy > 0:
                self.fuzzy.update(path)
        self.lanes = Lanes(self._closed({(0, 0)}), lambda state, byte: (self._step(state, byte), 0))

    def _closed(self, at: set[tuple[int, int]]) -> Hashable:
        """With the nodes reached by leaving out a letter. Edits only lead along terms that allow them."""
        skipped = {(to, 1) for node, edits in at if not edits and node >= 0 for to in self.onward.get(node, ())}
        whole = {node for node, edits in at if not edits}
        return frozenset(x for x in at | skipped if not x[1] or x[0] not in whole) or None

    def _step(self, state: frozenset[tuple[int, int]], byte: int) -> Hashable:
        """Negative nodes stand for a stem that was found: whatever follows, it stays.

        Edits begin with a character's first byte. With 2 for ``edits``, the rest of that character is passed over.
        """
        after, inside, edited = set(), 0x80 <= byte < 0xC0, 2 if byte >= 0xC0 else 1
        for node, edits in state:
            if node < 0:
                after.add((node, 0))
                continue
            if inside and edits == 2:
                after.add((node, 2))
                continue
            if (to := self.child[node].get(byte)) is not None and (not edits or to in self.fuzzy):
                after.add((to, min(edits, 1)))
                if not edits and to in self.stem:
                    after.add((-1 - self.stem[to], 0))
            if not edits and not inside:
                after |= {(to, edited) for to in self.onward.get(node, ())}
                if node in self.fuzzy:
                    after.add((node, edited))
        return self._closed(after)

    def _best(self, state: Hashable) -> tuple[int, bool] | None:
        """The heaviest term that a finished word has, and whether it has an edit."""
        found = [(self.terms[-1 - node].weight, -1 - node, False) for node, _ in state or () if node < 0]
        found += [((self.terms[k].fuzzy if e else self.terms[k].weight), k, bool(e)) for node, e in state or () if (k := self.word.get(node)) is not None]
        best = max((x for x in found if x[0] > 0), default=None)
        return best and best[1:]

    def find(self, texts: pa.Array) -> Iterator[tuple[int, int, bool, bool]]:
        """Text, term, whether it is misspelled, and whether it is quoted, for each occurrence."""
        data, offsets = flat(_plain(texts))
        found = words(data, offsets, ALPHANUMERIC)
        if not len(found.start) or not self.terms:
            return
        _, one, each = np.unique(hashes(data, found), return_index=True, return_inverse=True)
        state, _ = self.lanes.run(data, found.start[one], found.end[one])
        best = {s: x for s in np.unique(state).tolist() if (x := self._best(self.lanes.states[s]))}
        for at in np.flatnonzero(np.isin(state, list(best))[each]).tolist():
            row = int(np.searchsorted(found.first, at, "right")) - 1
            begin = found.end[at - WINDOW - 1] if at - WINDOW > found.first[row] else offsets[row]
            end = found.start[at + WINDOW + 1] if at + WINDOW + 1 < found.first[row + 1] else offsets[row + 1]
            before, after = data[begin : found.start[at]].tobytes(), data[found.end[at] : end].tobytes()
            yield row, *best[int(state[each[at]])], before.count(b'"') % 2 == 1 and b'"' in after


def _families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The least hash of each text's shingles in three orders; near copies mostly agree on one."""
    for batch in sliced(batches):
        data, offsets = flat(batch.column("text"))
        found = words(data, offsets, ALPHANUMERIC)
        hashed, text = shingles(hashes(data, found), found.first, 5)
        first = np.searchsorted(text, np.arange(batch.num_rows))
        least = np.zeros((3, batch.num_rows), np.uint64)
        if len(hashed):
            for k in range(3):
                least[k] = np.minimum.reduceat(mixed(hashed + np.uint64(k)), np.minimum(first, len(hashed) - 1))
        yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(x.view(np.int64)) for x in least)], [*batch.schema.names, "f0", "f1", "f2"])


def _features(text: str) -> set[str]:
    """The words of a text, and their beginnings, marked with a star."""
    data, offsets = flat(_plain(pa.array([text], pa.string())))
    found = words(data, offsets, ALPHANUMERIC)
    plain = data.tobytes()
    own = {plain[a:b].decode(errors="ignore") for a, b in zip(found.start.tolist(), found.end.tolist(), strict=True)}
    own = {w for w in own if len(w) >= STEMS[0] and not w.isdigit()}
    return own | {f"{w[:k]}*" for w in own for k in STEMS if k < len(w)}


def _counted(docs: DataFrame, among: frozenset[str] | None = None) -> DataFrame:
    """In how many texts each feature occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                own = _features(text or "")
                total.update(own if among is None else own & among)
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["term", "n"])

    return docs.select("text").mapInArrow(count, "term string, n bigint").groupBy("term").agg(F.sum("n").alias("n"))


def _ratio(toxic: int, clean: int, all_toxic: int, all_clean: int) -> float:
    """Log-likelihood ratio of a term's counts against equal shares in both classes."""
    share = all_toxic / (all_toxic + all_clean)
    n = toxic + clean
    return 2 * sum(x * math.log(x / (n * s)) for x, s in ((toxic, share), (clean, 1 - share)) if x)


def learn_lexicon(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, most_terms: int = MOST_TERMS) -> Lexicon:
    """Terms of toxic documents, from at most ``sample_rows`` rows of ``labels`` (``doc_id``, ``toxic``), picked by hash.

    Near copies in the sample count once, or what they share would look typical.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    picked = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("toxic", "text").mapInArrow(_families, "toxic int, text string, f0 bigint, f1 bigint, f2 bigint"))
    sample = stored(sample.dropDuplicates(["f0"]).dropDuplicates(["f1"]).dropDuplicates(["f2"]))
    size = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    all_toxic, all_clean = size.get(1, 0), size.get(0, 0)
    if not all_toxic or not all_clean:
        return Lexicon([], -math.inf, 0.0)
    toxic = _counted(sample.where("toxic = 1")).where(F.col("n") >= 3).orderBy(F.desc("n"), "term").limit(50 * most_terms)
    toxic = {r.term: r.n for r in toxic.collect()}
    clean = {r.term: r.n for r in _counted(sample.where("toxic = 0"), frozenset(toxic)).collect()}
    ratio = {t: _ratio(n, clean.get(t, 0), all_toxic, all_clean) for t, n in toxic.items()}
    weight = {t: math.log((n + 0.5) / (all_toxic + 1) / ((clean.get(t, 0) + 0.5) / (all_clean + 1))) for t, n in toxic.items()}
    least = LEAST_RATIO + 2 * math.log(max(1, len(toxic)))
    common = math.log(5 * all_clean / all_toxic)
    good = [t for t in toxic if ratio[t] >= least and weight[t] > common]
    chosen: list[Term] = []
    stems: list[str] = []
    for t in sorted((t for t in good if t[-1] == "*"), key=lambda t: (-ratio[t], -len(t), t)):
        own = t[:-1]
        single = max((toxic[w] for w in good if w[-1] != "*" and w.startswith(own)), default=0)
        if single < 0.8 * toxic[t] and not any(own.startswith(s) or s.startswith(own) for s in stems):
            stems.append(own)
            chosen.append(Term(own, True, weight[t], 0.0))
    for t in good:
        if t[-1] != "*" and not any(t.startswith(s) for s in stems):
            fuzzy = max(0.0, weight[t] - MISSPELLED) if len(t) >= FUZZY_LENGTH else 0.0
            chosen.append(Term(t, False, weight[t], fuzzy))
    chosen = sorted(chosen, key=lambda x: (-ratio[x.text + "*" * x.stem], x.text))[:most_terms]
    learned = {x.text: x for x in chosen if x.stem}
    forms = [
        Term(x.text, False, x.weight, weight[t] - MISSPELLED, t)
        for t in sorted(toxic)
        if t[-1] != "*" and len(t) >= FUZZY_LENGTH and weight[t] > max(MISSPELLED, common)
        for k in STEMS
        if (x := learned.get(t[:k])) and k <= len(t)
    ]
    return _checked(sample, chosen + forms, all_toxic, all_clean)


def _checked(sample: DataFrame, terms: list[Term], all_toxic: int, all_clean: int) -> Lexicon:
    """Misspelled forms of a term count only if clean documents hardly have them."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(terms)
        for batch in sliced(batches):
            found: list[set[int]] = [set() for _ in range(batch.num_rows)]
            for row, term, misspelled, _ in matcher.find(batch.column("text")):
                found[row].add(term if misspelled else -1)
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array([sorted(x) for x in found], pa.list_(pa.int32()))], ["toxic", "terms"])

    seen = sample.select("toxic", "text").mapInArrow(look, "toxic int, terms array<int>")
    count = {(r.term, r.toxic): r["count"] for r in seen.select("toxic", F.explode_outer("terms").alias("term")).groupBy("term", "toxic").count().collect()}
    often = {k for k in range(len(terms)) if count.get((k, 0), 0) * all_toxic > 0.2 * max(1, count.get((k, 1), 0)) * all_clean or count.get((k, 0), 0) > count.get((k, 1), 0)}
    terms = [t._replace(fuzzy=0.0) if k in often else t for k, t in enumerate(terms)]
    without = (count.get((None, 1), 0) + 0.5) / (count.get((None, 1), 0) + count.get((None, 0), 0) + 1)
    return Lexicon(terms, math.log(all_toxic / all_clean), min(without, 0.49))


def toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` with ``score`` from 0 to 1, and ``terms``, those found in ``text``. Columns with these names are replaced."""
    docs = docs.drop("score", "terms")
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, prior, without = shared.value
        matcher = Matcher(terms)
        for batch in sliced(batches):
            found: dict[int, dict[str, float]] = {}
            for row, term, misspelled, quoted in matcher.find(batch.column("text")):
                weight = (terms[term].fuzzy if misspelled else terms[term].weight) * (QUOTED if quoted else 1)
                own = found.setdefault(row, {})
                own[terms[term].text] = max(own.get(terms[term].text, 0.0), weight)
            scores = [without if row not in found else max(without, 1 / (1 + math.exp(-prior - sum(found[row].values())))) for row in range(batch.num_rows)]
            names = [sorted(found.get(row, ())) for row in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64()), pa.array(names, pa.list_(pa.string()))], [*batch.schema.names, "score", "terms"])

    return docs.mapInArrow(score, docs.withColumns({"score": F.lit(0.0), "terms": F.array(F.lit(""))}).schema)
