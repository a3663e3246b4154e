import hashlib
import random

from lakestrata.llm.dialogues import perspectives
from lakestrata.llm.reputation import Rule, host_reputation, judge_urls
from lakestrata.llm.syncmers import edited_fingerprints

RULES = [Rule("allow", "com/"), Rule("block", "example.com/en/"), Rule("allow", "www.example.com/en/")]


def test_longest_rule_wins(spark):
    urls = {
        "http://a.Example.COM/en/x?q": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "x://notexample.com/en/#f": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://a.org?x=http://b.com/": ("a.org", "", None, "allow"),
        "a.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(k, url, "x") for k, url in enumerate(urls)], "page_id bigint, url string, host string")
    none = spark.createDataFrame([(None, None)], "page_id bigint, bad int")
    found = {r.page_id: tuple(r[1:5]) for r in judge_urls(pages, none, RULES).collect()}
    assert found == dict(enumerate(urls.values()))
    assert judge_urls(pages.limit(0), none, RULES).count() == 0


def test_hosts_lean_on_their_domain(spark):
    # a.bad.org has no labels of its own, its siblings are bad; good.org is clean.
    pages = [(k, f"h{k % 5}.{'bad' if k % 2 else 'good'}.org") for k in range(400)] + [(1000, "new.bad.org"), (1001, "new.good.org")]
    outcomes = spark.createDataFrame([(k, k % 2 if k % 17 else 1 - k % 2) for k in range(400)] + [(5000, 1)], "page_id bigint, bad int")
    found = {r.host: r.alpha / (r.alpha + r.beta) for r in host_reputation(spark.createDataFrame(pages, "page_id bigint, host string"), outcomes).collect()}
    assert len(found) == 12 and found["new.bad.org"] > 0.8 and found["new.good.org"] < 0.2
    urls = spark.createDataFrame([(k, f"http://{h}/") for k, h in pages], "page_id bigint, url string")
    verdicts = {r.host: r.verdict for r in judge_urls(urls, outcomes, []).collect()}
    assert verdicts["h1.bad.org"] == "block" and verdicts["h1.good.org"] == "allow"


def test_every_participant_is_assistant_once(spark):
    # Made-up chat turns.
    turns = [(1, 0, "system", "be kind"), (1, 1, "ann", "hi"), (1, 2, "bob", "héllo"), (1, 3, "ann", None), (1, 70, "cy", "late"), (2, None, None, "x"), (None, 1, "ann", "y"), (None, 1, "ann", "y")]
    found = {(r.conv_id, r.speaker, r.part): r for r in perspectives(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string"), 4).collect()}
    assert set(found) == {*((1, who, part) for who in ("ann", "bob", "cy") for part in (0, 1)), (2, "unknown", 0), (None, "ann", 0)}
    ann = found[1, "ann", 0]
    assert ann.text == "<|system|>\nbe kind\n<|assistant|>\nhi\n<|user bob|>\nhéllo\n<|assistant|>\n\n"
    assert [ann.text[m.start : m.end] for m in ann.mask] == ["hi", ""]
    assert [(m.role, m.name, m.train) for m in found[1, "bob", 0].messages] == [("system", "system", False), ("user", "ann", False), ("assistant", "bob", True), ("user", "ann", False)]
    assert len(found[None, "ann", 0].mask) == 2 and found[1, "ann", 1].mask == []
    assert found[1, "cy", 1].text == "<|system|>\nbe kind\n<|assistant|>\nlate\n"


def rendered(turns, size):
    """The same dialogues by a plain walk over all turns."""
    talks = {}
    for conv_id, turn, role, text in turns:
        talks.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "unknown", text or ""))
    out = {}
    for conv_id, rows in talks.items():
        rows.sort()
        parts = [rows[k : k + size] for k in range(0, len(rows), size)]
        lead = [row for row in parts[0] if row[2] == "system"]
        for speaker in {row[2] for row in rows} - {"system"}:
            for k, part in enumerate(parts):
                heads = {speaker: "assistant", "system": "system"}
                lines = [(heads.get(name, f"user {name}"), text) for _, _, name, text in (lead if k else []) + part]
                out[conv_id, speaker, k] = "".join(f"<|{head}|>\n{text}\n" for head, text in lines), [text for head, text in lines if head == "assistant"]
    return out


def test_long_dialogues_continue_under_their_system_turns(spark):
    # Made-up chat turns, many with equal or missing numbers.
    pick = random.Random(10)
    turns = [(1, k, "system" if k in (0, 150) else pick.choice(["ann", "bob"]), f"t{k}") for k in range(200)]
    turns += [(pick.choice([2, 3, None]), pick.choice([None, 1, 1, 2, 9]), pick.choice(["ann", None, "system"]), pick.choice(["x", "é", None])) for _ in range(300)]
    turns += [(4, 7, "ann", "again")] * 150 + [(5, 1, "ann", "short"), (6, 1, "system", "alone")]
    pick.shuffle(turns)
    docs = spark.createDataFrame([(*t, "x", 1) for t in turns], "conv_id bigint, turn bigint, role string, text string, speaker string, part int")
    found = {(r.conv_id, r.speaker, r.part): (r.text, [r.text[m.start : m.end] for m in r.mask]) for r in perspectives(docs).collect()}
    assert found == rendered(turns, 64)
    assert perspectives(docs.limit(0)).count() == 0


def test_fingerprints_follow_the_text(spark):
    pick = random.Random(6)
    salad = lambda n: " ".join(f"wé{pick.randrange(900)}" for _ in range(n))
    rows = [(k * 7, salad(pick.choice([0, 1, 4, 50, 300]))) for k in range(60)] + [(-5, None), (2, "one"), (3, "x y " * 30000), (1001, salad(200))]
    rows += [(1002, rows[-1][1])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, next string").repartition(5)
    found = {r.doc_id: r for r in edited_fingerprints(docs).collect()}
    rows = sorted(((k, t or "") for k, t in rows), reverse=True)
    assert len(found) == len(rows)
    for (k, text), (_, after) in zip(rows, rows[1:] + rows[:1], strict=True):
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (found[k].n_chars, found[k].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        if len(text) > 1000 and k not in (3, 1002):
            assert 0.15 < found[k].near_edited < 0.75 and found[k].near_next < 0.1
    assert found[1001].fingerprint == found[1002].fingerprint and found[1002].near_next == 1
    assert edited_fingerprints(docs.limit(0)).count() == 0
