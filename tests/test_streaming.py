import datetime as dt
import os

import pytest

from lakestrata.streaming import line_counts

HEADER = "order_id,item_seq,dt,customer_id,product_id,quantity,unit_price,discount_pct,tax_amount,channel\n"


def write_file(folder, name, lines, arrived):
    # Made-up order lines for the test.
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(HEADER + "".join(lines))
    stamp = arrived.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (stamp, stamp))


def test_line_counts_survive_restarts(spark, tmp_path):
    landing, counts, ckpt = str(tmp_path / "landing"), str(tmp_path / "counts"), str(tmp_path / "ckpt")
    os.makedirs(landing)
    day = dt.datetime(2025, 8, 2, 2)
    write_file(landing, "a.csv", ["1,1,2025-08-01,C,P,1,1,1,1,app\n", "1,2,2025-08-01,C,P,1,1,1,1,app\n", "2,1,2025-08-01,C,P,1,1,1,1,App\n"], day)
    line_counts.start_line_counts(spark, landing, counts, ckpt).awaitTermination()
    write_file(landing, "b.csv", ["1,3,2025-08-01,C,P,1,1,1,1,app\n", "3,1,,C,P,1,1,1,1,\n"], day + dt.timedelta(days=1))
    line_counts.start_line_counts(spark, landing, counts, ckpt).awaitTermination()
    line_counts.start_line_counts(spark, landing, counts, ckpt).awaitTermination()
    got = {(r.dt, r.channel): (r.lines, r.orders) for r in line_counts.daily_line_counts(spark, counts).collect()}
    assert got == {("2025-08-01", "app"): (3, 1), ("2025-08-01", "App"): (1, 1), (None, None): (1, 1)}
