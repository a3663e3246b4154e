import datetime as dt
import random

from lakestrata.operators.ranking import global_rank
from lakestrata.plans import orders
from pyspark.sql import functions as F

T = dt.datetime(2025, 8, 1, 10)
SCHEMA = "order_id bigint, customer_id string, amount double, status string, order_time timestamp_ntz"


def test_dedup_happens_before_the_amount_filter(spark):
    raw = spark.createDataFrame(
        [(1, "C1", 10.0, "completed", T), (1, "C1", -5.0, "refunded", T + dt.timedelta(hours=1)),
         (2, "C2", 3.0, "completed", T), (2, "C2", 3.0, "completed", T), (3, None, None, "pending", T), (None, "C4", 1.0, "x", T)],
        SCHEMA,
    )
    got = {r.order_id: r.amount for r in orders.clean_orders(raw).collect()}
    assert got == {2: 3.0, None: 1.0}


def test_update_delete_is_idempotent(spark):
    clean = spark.createDataFrame(
        [(1, "C", 5.0, "cancelled", T), (2, "C", 5.0, "refunded", T), (3, "C", 5.0, "Cancelled", T), (4, "C", 5.0, None, T)], SCHEMA
    )
    once = orders.cancel_and_refund(clean)
    twice = orders.cancel_and_refund(once)
    expected = [(2, 0.0), (3, 5.0), (4, 5.0)]
    assert sorted((r.order_id, r.amount) for r in once.collect()) == expected
    assert sorted((r.order_id, r.amount) for r in twice.collect()) == expected


def test_global_rank_matches_brute_force_with_ties(spark):
    rnd = random.Random(5)
    values = [(f"c{i}", float(rnd.choice([1, 2, 2, 3, 5, 8, 8, 8]))) for i in range(400)]
    df = spark.createDataFrame(values, "customer_id string, revenue double")
    got = {r.customer_id: r.revenue_rank for r in global_rank(df, [F.col("revenue").desc()], "revenue_rank", partitions=6).collect()}
    for cid, rev in values:
        assert got[cid] == 1 + sum(1 for _, other in values if other > rev)
    numbered = global_rank(df, [F.col("revenue").desc(), F.col("customer_id")], "n", "row_number", partitions=5)
    assert sorted(r.n for r in numbered.collect()) == list(range(1, 401))


def test_ranked_revenue_is_sorted(spark):
    clean = spark.createDataFrame([(i, f"C{i % 7}", float(i % 5 + 1), "completed", T) for i in range(50)], SCHEMA)
    ranks = [(r.revenue, r.revenue_rank) for r in orders.ranked_revenue(clean).collect()]
    assert ranks == sorted(ranks, key=lambda x: (-x[0], x[1]))
    assert ranks[0][1] == 1


def test_ranking_and_neighbours_with_more_ranges_than_rows(spark):
    from lakestrata.operators.sequence import with_neighbours

    df = spark.createDataFrame([("c1", 5.0), ("c2", 5.0), ("c3", 1.0)], "customer_id string, revenue double")
    ranks = {r.customer_id: r.revenue_rank for r in global_rank(df, [F.col("revenue").desc()], "revenue_rank", partitions=16).collect()}
    assert ranks == {"c1": 1, "c2": 1, "c3": 3}
    seq = spark.createDataFrame([("k", 1, 10), ("k", 2, 20), ("k", 3, 30)], "k string, s long, v long")
    got = {r.s: (r.prev_v, r.next_v) for r in with_neighbours(seq, "k", "s", ["v"], partitions=16).collect()}
    assert got == {1: (None, 20), 2: (10, 30), 3: (20, None)}


def test_ranks_and_neighbours_hold_beyond_the_range_sample(spark):
    """Enough rows that range bounds come from a sample, with all columns kept."""
    from pyspark.sql import Window

    from lakestrata.operators.sequence import with_neighbours

    df = spark.range(200_000).select(
        (F.col("id") % 3).alias("k"), F.col("id").alias("s"), (F.xxhash64("id") % 50_000).alias("revenue"), F.sha2(F.col("id").cast("string"), 256).alias("text")
    )
    ranked = global_rank(df, [F.col("revenue").desc()], "revenue_rank", partitions=16)
    plain = df.withColumn("want", F.rank().over(Window.orderBy(F.col("revenue").desc()))).select("s", "want")
    assert ranked.join(plain, "s").where("revenue_rank != want").count() == 0
    stepped = with_neighbours(df, "k", "s", ["s", "text"], partitions=16)
    assert stepped.where("not (prev_s <=> if(s < 3, null, s - 3)) or not (next_s <=> if(s >= 199997, null, s + 3))").count() == 0


def test_latest_time_does_not_depend_on_the_session_zone(spark):
    from lakestrata.operators.dedup import descending_time

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("select explode(array(timestamp_ntz'2025-03-09 02:30:00', timestamp_ntz'2025-03-09 03:10:00', timestamp_ntz'2025-11-02 01:30:00')) t")
        assert [str(r.t)[5:16] for r in df.orderBy(descending_time("t")).collect()] == ["11-02 01:30", "03-09 03:10", "03-09 02:30"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
