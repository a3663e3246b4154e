import io
import random
import re
from hashlib import sha256

from zstandard import ZstdDecompressor

from lakestrata.llm.fill_middle import fill_in_middle, framed


def digest(text):
    return sha256(text.encode()).hexdigest()


def expected(doc_id, text, seed):
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    n = len(units)
    h = [int(digest(f"{seed}:{doc_id}")[k : k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_a_plain_version(spark):
    pick = random.Random(8)
    texts = ["".join(pick.choices(["a", "é", "中", " ", "\n", "\x85", "word", "<P", ">", " "], k=pick.randrange(60))) for _ in range(300)]
    texts += [None, "", " ", "  x", "x  ", "a <P> b", "a<M>b", "no white space " * 3000, "é" * 90_000, *["twice"] * 9]
    docs = spark.createDataFrame([(k, t, "x", 1.0) for k, t in enumerate(texts)], "doc_id int, text string, frames string, n double")
    for seed, frame_bytes in ((42, 1 << 15), (7, 9)):
        parts = framed(docs, frame_bytes)
        assert parts.columns == ["doc_id", "n", "frames"]
        found = {r.doc_id: r for r in fill_in_middle(parts, seed).collect()}
        forms = set()
        for k, text in enumerate(texts):
            n, form, prefix, middle, output = expected(k, text or "", seed)
            row = found[k]
            assert (row.n, row.form, row.prefix_chars, row.middle_chars) == (n, form, prefix, middle), text
            assert (row.output_sha256, row.restored_sha256) == (digest(output), digest(text or ""))
            stream = ZstdDecompressor().stream_reader(io.BytesIO(b"".join(row.output)), read_across_frames=True)
            assert stream.read().decode() == output
            forms.add(form)
        assert forms == {"plain", "spm", "psm"}


def test_empty_table(spark):
    assert fill_in_middle(framed(spark.createDataFrame([], "doc_id bigint, text string")), 1).count() == 0
