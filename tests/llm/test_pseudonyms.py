import re

import pytest

from lakestrata.llm.pseudonyms import Permutation, Pseudonyms, check_digit, pseudonymise

# All values below are made up for the test.
TEXT = (
    "Ann.Lee42@mail7.example.com paid with 4111 1111 1111 1111 on 2024-02-29 (29/02/2024, 29.02.2024), "
    'called +1 (017) 555-7713 from 10.20.30.40, ssn 123-45-6789, token = "b44e15e09fd311c3cf3163b66d5a9875b883d8ce".'
)
DECOYS = "4111111111111112, 2024-02-30, 300.1.1.1, version 2.0, 1.2.3, 000-12-3456, b44e15e09fd311c3cf3163b66d5a9875, a@b, 0000000000000000"


def test_permutation_is_one_to_one_and_can_be_undone():
    keyed = Permutation(b"k")
    for size in (1, 2, 3, 10, 1000):
        assert sorted(keyed.apply(x, size, "t") for x in range(size)) == list(range(size))
        assert all(keyed.apply(keyed.apply(x, size, "t"), size, "t", undo=True) == x for x in range(size))
    assert [keyed.apply(x, 1000, "t") for x in range(9)] != [Permutation(b"l").apply(x, 1000, "t") for x in range(9)]


def test_values_change_within_their_format():
    text, changed = Pseudonyms(b"k").replace(TEXT)
    assert changed == 9
    shape = lambda t: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d+", "9", t)))
    assert shape(text.partition("token")[0]) == shape(TEXT.partition("token")[0])
    for value in ("Ann.Lee42", "4111 1111", "2024-02-29", "29/02/2024", "29.02.2024", "555-7713", "10.20.30.40", "123-45", "b44e15"):
        assert value not in text
    card = re.search(r"\d{4} \d{4} \d{4} \d{4}", text)[0].replace(" ", "")
    assert check_digit(card[:-1]) == int(card[-1])
    assert Pseudonyms(b"k", undo=True).replace(text)[0] == TEXT
    assert Pseudonyms(b"k").replace(DECOYS) == (DECOYS, 0)


def test_values_stay_linked_across_documents(spark):
    rows = [(1, f"a {TEXT}", 5), (2, f"{TEXT} b", 5), (3, None, 5), (3, "", None), (4, "x" * 200_000 + " 10.20.30.40", 5)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, replaced int")
    found = {r.doc_id: (r.text, r.replaced) for r in pseudonymise(docs, b"k").where("doc_id != 3").collect()}
    assert found[1][0][2:] == found[2][0][:-2] and found[4][1] == 1
    assert sorted(map(str, (r.text for r in pseudonymise(docs, b"k").where("doc_id = 3").collect()))) == ["", "None"]
    assert pseudonymise(docs.limit(0), b"k").count() == 0


# Made-up values, each with what has to change in it.
@pytest.mark.parametrize(
    ("text", "value"),
    [
        ("4111 1111 1111 1111 12/26", "4111 1111 1111 1111"),
        ("5 4111 1111 1111 1111", "4111 1111 1111 1111"),
        ("2024 4111-1111-1111-1111 123", "4111-1111-1111-1111"),
        ("4111 1111 1111 1111 10.20.30.40", "10.20.30.40"),
        ("4111 1111 1111 1111 31/05/2024", "31/05/2024"),
        ("at 2024-05-31T10:00", "2024-05-31"),
        ("on 12/31/1999", "12/31/1999"),
        ("call +33 6 12 34 56 78 now", "6 12 34 56 78"),
        ("call +41 44 123 45 67 now", "44 123 45 67"),
    ],
)
def test_values_change_beside_other_digits_and_in_other_notations(text, value):
    for key in map(str, range(40)):
        new, changed = Pseudonyms(key.encode()).replace(text)
        assert changed and value not in new and re.sub(r"\d+", "9", new) == re.sub(r"\d+", "9", text)
        assert Pseudonyms(key.encode(), undo=True).replace(new)[0] == text


def test_long_rows_of_numbers_take_little_time():
    text = " ".join(str(k * 7919 % 10007) for k in range(20_000))
    new, changed = Pseudonyms(b"k").replace(text)
    assert changed and len(new) == len(text)
