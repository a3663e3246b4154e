import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from lakestrata.llm.pieces import PieceModel, encode_and_decode

MODEL = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def odd_texts():
    # Made-up character salad that exercises merges, runs of spaces and unknown characters.
    pick = random.Random(3)
    salad = ["".join(pick.choice("ethaoins rdl\n  .,=-▁ü中\U0001f44d") for _ in range(pick.randrange(60))) for _ in range(400)]
    return [None, "", " ", "  ", "▁", "▁x▁▁ y", "\x00\x01", "<s> <unk> <0x41>", "a" * 3000, "ab" * 4000, "=" * 99, "the" * 500, "1234567" * 50, *salad, "twice", "twice"]


def test_ids_and_texts_equal_the_library(spark, library):
    rows = [(k, text, "x", 1) for k, text in enumerate(odd_texts())]
    found = encode_and_decode(spark.createDataFrame(rows, "doc_id bigint, text string, ids string, n int"), MODEL)
    for row in found.collect():
        want = library.encode(row.text or "")
        assert (row.ids, row.decoded) == (want, library.decode(want))
    assert encode_and_decode(spark.createDataFrame([], "text string"), MODEL).count() == 0


def test_any_ids_decode_as_in_the_library(library):
    model, pick = PieceModel(MODEL), random.Random(4)
    for _ in range(500):
        ids = [pick.randrange(32000) if pick.random() < 0.6 else pick.randrange(3, 259) for _ in range(8)]
        assert model.decode(ids) == library.decode(ids)
