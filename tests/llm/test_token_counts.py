import os
import random

from tokenizers import Tokenizer

from lakestrata.llm.token_counts import count_tokens

FILE = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def test_counts_equal_the_library(spark):
    # Made-up character salad around the split rule's special cases.
    pick = random.Random(9)
    salad = ["".join(pick.choice(["'", "'s", "'ll", "re", "the", "a", " ", "  ", "\n", " ", "é", "中", "1", "٣", "!", "…", "\U0001f44d", "<|endoftext|>"]) for _ in range(pick.randrange(40))) for _ in range(1500)]
    texts = [None, "", " ", "a" * 5000, "ab" * 3000, "xyzzy" * 900, "=" * 700, " " * 900, "<|endoftext|>", "<|endoftext|", "|>", "'s", *salad, "twice", "twice"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, n_tokens string")
    library = Tokenizer.from_file(FILE)
    for row in count_tokens(docs, FILE).collect():
        assert row.n_tokens == len(library.encode(row.text or "", add_special_tokens=False).ids), row.text
    assert count_tokens(docs.limit(0), FILE).count() == 0
