import datetime as dt
import random

from pyspark.sql import functions as F

from lakestrata.plans import catalogue

SCHEMA = "product_id string, op string, seq bigint, changed_at timestamp_ntz, list_price double, brand_code string"
T = dt.datetime(2025, 8, 1)


def feed(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def random_feed(seed=7, products=12, changes=160):
    rnd = random.Random(seed)
    rows, live = [], {}
    for seq in range(1, changes + 1):
        pid = f"P{rnd.randrange(products)}"
        if pid not in live:
            op = "INSERT"
        else:
            op = rnd.choice(["UPDATE", "UPDATE", "UPDATE", "DELETE"])
        if op == "DELETE":
            rows.append((pid, op, seq, T + dt.timedelta(hours=seq), None, None))
            live.pop(pid, None)
        else:
            price = rnd.choice([1.0, 2.0, None])
            brand = rnd.choice(["a", "b", None])
            rows.append((pid, op, seq, T + dt.timedelta(hours=seq), price, brand))
            live[pid] = True
    copies = rnd.sample(rows, 10)
    shuffled = rows + copies
    rnd.shuffle(shuffled)
    return rows, shuffled


def brute_state(rows, as_of=None):
    state = {}
    for pid, op, seq, at, price, brand in sorted(set(rows), key=lambda r: r[2]):
        if as_of is not None and at > as_of:
            continue
        state[pid] = None if op == "DELETE" else (price, brand, seq, at)
    return {k: v for k, v in state.items() if v is not None}


def none_last(row):
    return tuple((x is None, x if x is not None else 0) for x in row)


def brute_history(rows):
    out, open_ = [], {}
    for pid, op, seq, at, price, brand in sorted(set(rows), key=lambda r: r[2]):
        cur = open_.get(pid)
        if op == "DELETE":
            if cur is not None:
                cur[4] = at
                open_[pid] = None
            continue
        if cur is None or (cur[1], cur[2]) != (price, brand):
            if cur is not None:
                cur[4] = at
            cur = [pid, price, brand, at, None, seq]
            out.append(cur)
            open_[pid] = cur
    return sorted((tuple(v) for v in out), key=none_last)


def test_current_state_matches_brute_force(spark):
    rows, delivered = random_feed()
    got = {r.product_id: (r.list_price, r.brand_code, r.seq, r.changed_at) for r in catalogue.current_prices(feed(spark, delivered)).collect()}
    assert got == brute_state(rows)


def test_state_as_of_and_diff(spark):
    rows, delivered = random_feed(seed=3)
    df = feed(spark, delivered)
    t1, t2 = T + dt.timedelta(hours=50), T + dt.timedelta(hours=120)
    old = {r.product_id: (r.list_price, r.brand_code) for r in catalogue.prices_as_of(df, t1).collect()}
    new = {r.product_id: (r.list_price, r.brand_code) for r in catalogue.prices_as_of(df, t2).collect()}
    assert old == {k: v[:2] for k, v in brute_state(rows, t1).items()}
    assert catalogue.prices_as_of(df, T - dt.timedelta(days=1)).count() == 0
    applied = dict(old)
    for r in catalogue.price_diff(catalogue.prices_as_of(df, t1), catalogue.prices_as_of(df, t2)).collect():
        if r.change_type == "delete":
            applied.pop(r.product_id)
        else:
            applied[r.product_id] = (r.new_list_price, r.new_brand_code)
    assert applied == new


def test_scd2_matches_brute_force_and_never_overlaps(spark):
    rows, delivered = random_feed(seed=11)
    hist = catalogue.price_history(feed(spark, delivered))
    got = sorted((tuple(r) for r in hist.collect()), key=none_last)
    assert got == brute_history(rows)
    by_product = {}
    for pid, _, _, start, end, _ in got:
        by_product.setdefault(pid, []).append((start, end))
    for spans in by_product.values():
        spans.sort()
        for (s1, e1), (s2, _) in zip(spans, spans[1:]):
            assert e1 is not None and e1 <= s2


def test_stored_state_keeps_deletes_against_late_changes(spark, store):
    first = feed(spark, [("P1", "INSERT", 1, T, 1.0, "a"), ("P1", "DELETE", 3, T + dt.timedelta(hours=3), None, None)])
    assert catalogue.upsert_price_state(store, first).count() == 0
    late = feed(spark, [("P1", "UPDATE", 2, T + dt.timedelta(hours=2), 5.0, "a")])
    assert catalogue.upsert_price_state(store, late).count() == 0
    back = feed(spark, [("P1", "INSERT", 4, T + dt.timedelta(hours=4), 7.0, "b")])
    assert [tuple(r)[:3] for r in catalogue.upsert_price_state(store, back).collect()] == [("P1", 7.0, "b")]
    assert catalogue.upsert_price_state(store, back).filter(F.col("seq") == 4).count() == 1


def test_neighbours_split_a_hot_key_across_ranges(spark):
    from lakestrata.operators.sequence import with_neighbours

    rows = [("hot", i, i * 10) for i in range(300)] + [("a", 1, 1), ("a", 5, 5), ("b", 2, 2), (None, 1, 7), (None, 2, 8)]
    df = spark.createDataFrame(rows, "k string, s long, v long")
    got = {(r.k, r.s): (r.prev_v, r.next_v) for r in with_neighbours(df, "k", "s", ["v"], partitions=7).collect()}
    by_key = {}
    for k, s_, v in rows:
        by_key.setdefault(k, []).append((s_, v))
    for k, seqs in by_key.items():
        seqs.sort()
        for i, (s_, _) in enumerate(seqs):
            prev_v = seqs[i - 1][1] if i > 0 else None
            next_v = seqs[i + 1][1] if i + 1 < len(seqs) else None
            assert got[(k, s_)] == (prev_v, next_v), (k, s_)


def test_running_total_of_a_key_over_many_ranges(spark):
    import random

    from lakestrata.operators.sequence import with_running_total

    pick = random.Random(7)
    rows = [(pick.choice(["hot"] * 8 + [None, "b", "c"]), at, pick.randrange(-5, 9)) for at in pick.sample(range(100_000), 2000)]
    found = with_running_total(spark.createDataFrame(rows, "k string, at int, n int"), "k", "at", "n", "total", partitions=13).collect()
    totals = {}
    for key, at, n in sorted(rows, key=lambda r: r[1]):
        totals[key, at] = totals.get(key, 0) + n
        totals[key] = totals[key, at]
    assert len(found) == len(rows) and all(totals[r.k, r.at] == r.total for r in found)


def test_price_state_gets_more_buckets_as_products_grow(spark, store):
    def batch(first, last):
        return spark.range(first, last).selectExpr(
            "concat('P', id) AS product_id", "'INSERT' AS op", "id AS seq", "timestamp_ntz'2025-08-01 00:00:00' AS changed_at", "double(id) AS list_price", "'b' AS brand_code"
        )

    assert catalogue.upsert_price_state(store, batch(0, 100), bucket_rows=2).count() == 100
    assert store.read(*catalogue.BUCKETS_TABLE).first()[0] == 64
    for _ in range(2):
        found = catalogue.upsert_price_state(store, batch(50, 400), bucket_rows=2)
        assert (found.count(), found.select("product_id").distinct().count()) == (400, 400)
        assert store.read(*catalogue.BUCKETS_TABLE).first()[0] == 256
