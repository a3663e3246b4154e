import random

import pyarrow as pa
from pyspark.sql import functions as F

from lakestrata.llm.toxicity import Lexicon, Matcher, Term, learn_lexicon, toxicity

# Invented words stand for insults throughout.
TERMS = [Term("grobnick", False, 7.0, 4.0), Term("vexil", True, 6.0, 0.0), Term("drabo", False, 5.0, 0.0)]


def distance(a, b):
    row = range(len(b) + 1)
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(new[-1] + 1, row[j + 1] + 1, row[j] + (x != y)))
        row = new
    return row[-1]


def test_one_edit_is_found_and_no_more():
    pick, term = random.Random(1), "grobnick"
    forms = {term}
    for _ in range(400):
        form = list(term)
        for _ in range(pick.choice([1, 1, 2])):
            k = pick.randrange(len(form))
            form[k : k + pick.choice([0, 1])] = pick.choice(["", "x", "g", "kk"])
        forms.add("".join(form))
    forms = sorted(forms - {""})
    found = {row: misspelled for row, k, misspelled, _ in Matcher(TERMS).find(pa.array(forms)) if k == 0}
    assert found == {row: form != term for row, form in enumerate(forms) if distance(form, term) <= 1}


def test_stems_quotes_and_case():
    texts = ["a VEXILUM!! b", "wexil vexi", 'they said "you grobnick" then', "“grobnick” is a word", "drabu", "", None, 'say "hello" you grobnick']
    assert list(Matcher(TERMS).find(pa.array(texts))) == [(0, 1, False, False), (2, 0, False, True), (3, 0, False, True), (7, 0, False, False)]


def test_learned_scores_hold_on_new_documents(spark):
    pick = random.Random(8)
    rows = []
    for k in range(900):
        text = [f"{pick.randrange(300)}word" for _ in range(60)]
        if toxic := k % 5 == 0:
            text[pick.randrange(60)] = pick.choice(["grobnick", "grobnick", "vexil" + pick.choice("abcdefgh") + "on"])
        rows.append((k, " ".join(text), int(toxic), 0.3))
    docs = spark.createDataFrame([*rows, (900, None, 0, 0.1), (900, "", 0, 0.1), (901, "grobnik " * 3000, 1, None)], "doc_id bigint, text string, toxic int, score double")
    lexicon = learn_lexicon(docs, docs.where("doc_id % 3 > 0 and doc_id < 900").select("doc_id", "toxic"))
    assert {t.text for t in lexicon.terms} == {"grobnick", "vexil"}
    wrong = toxicity(docs, lexicon).where((F.col("score") >= 0.5).cast("int") != F.col("toxic"))
    assert wrong.count() == 0


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "grobnick")], "doc_id bigint, text string")
    lexicon = learn_lexicon(docs, spark.createDataFrame([(1, None), (None, 1)], "doc_id bigint, toxic int"))
    assert [r.score for r in toxicity(docs, lexicon).collect()] == [0.0]
    assert toxicity(docs.limit(0), Lexicon(TERMS, -2.0, 0.1)).count() == 0


def test_an_edit_is_a_whole_character():
    terms = [Term("drabilo", False, 7.0, 4.0), Term("grébnik", False, 7.0, 4.0)]
    forms = ["drábilo", "drab語ilo", "grebnik", "grbnik", "grèbnik", "grébnik", "grébnîk", "grébni", "drábíló", "grebnîk"]
    found = {forms[row]: misspelled for row, _, misspelled, _ in Matcher(terms).find(pa.array(forms))}
    assert found == {form: form != "grébnik" for form in forms[:8]}


def test_misspelled_words_of_a_learned_stem_are_found(spark):
    pick = random.Random(9)
    rows = [(k, " ".join([f"{pick.randrange(300)}word" for _ in range(30)] + ["vexil" + "abcdefgh"[k // 5 % 8] + "on"] * (k % 5 == 0)), int(k % 5 == 0)) for k in range(900)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    lexicon = learn_lexicon(docs, docs.select("doc_id", "toxic"))
    new = spark.createDataFrame([(1, "a wexilaon"), (2, "a véxilbon vexilbon"), (3, "a wéxilaon")], "doc_id bigint, text string")
    found = {r.doc_id: (r.terms, r.score) for r in toxicity(new, lexicon).collect()}
    assert [found[k][0] for k in (1, 2, 3)] == [["vexil"], ["vexil"], []] and found[3][1] < found[1][1] < found[2][1]
