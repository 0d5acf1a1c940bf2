"""Hot keys: one pair or key holding a third of all rows, checked by brute force."""

import datetime as dt
import random

from pyspark.sql import functions as F

from msgflow.operators.joins import interval_join
from msgflow.operators.running import running_aggregate
from msgflow.plans import volume
from msgflow.schemas import CALLBACKS_TOPIC

UTC = dt.timezone.utc
BASE = 1_709_251_200_000  # 2024-03-01T00:00:00Z


def test_running_count_over_hot_pair_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        hot = i % 3 == 0
        frm, to = ("HOT", "+1") if hot else (f"s{rnd.randrange(20)}", f"+{rnd.randrange(50)}")
        ms = BASE + rnd.randrange(3 * 86_400_000)
        ts = dt.datetime.fromtimestamp(ms / 1000, UTC)
        rows.append(("e", ts, rnd.randrange(4), i, None, "e", "delivered", frm, to, ts))
    rows.append(rows[5])  # a replayed copy
    df = spark.createDataFrame(rows, CALLBACKS_TOPIC)
    got = {(r["partition"], r["offset"]): r["count"] for r in volume.daily_volume_changelog(df).collect()}
    uniq = {(r[2], r[3]): r for r in rows}.values()
    order = sorted(uniq, key=lambda r: (r[1], r[2], r[3]))
    seen = {}
    want = {}
    for r in order:
        k = (r[7], r[8], int(r[1].timestamp() * 1000) // 86_400_000)
        seen[k] = seen.get(k, 0) + 1
        want[(r[2], r[3])] = seen[k]
    assert got == want


def test_running_max_with_many_chunks(spark):
    rnd = random.Random(3)
    vals = [(0, i, rnd.randrange(1000)) for i in range(2000)]
    df = spark.createDataFrame(vals, "g int, o long, v long")
    out = running_aggregate(df, ["g"], ["o"], F.col("v"), F.floor(F.col("o") / 37), how="max", out="m")
    got = {r["o"]: r["m"] for r in out.collect()}
    best, want = -1, {}
    for _, o, v in vals:
        best = max(best, v)
        want[o] = best
    assert got == want


def test_interval_join_on_hot_key_matches_brute_force(spark):
    rnd = random.Random(11)
    width = 5 * 3600 * 1000
    left = [("K" if i % 3 == 0 else f"k{i % 40}", BASE + rnd.randrange(10 * 86_400_000), i) for i in range(900)]
    right = [("K" if i % 3 == 0 else f"k{i % 40}", BASE + rnd.randrange(10 * 86_400_000), i) for i in range(900)]
    ldf = spark.createDataFrame(left, "lk string, lms long, li int")
    rdf = spark.createDataFrame(right, "rk string, rms long, ri int")
    got = sorted((r["li"], r["ri"]) for r in interval_join(ldf, rdf, left_key="lk", right_key="rk",
                                                           left_ms="lms", right_ms="rms", width_ms=width).collect())
    want = sorted((a[2], b[2]) for a in left for b in right if a[0] == b[0] and abs(a[1] - b[1]) <= width)
    assert got == want
    anti = sorted(r["li"] for r in interval_join(ldf, rdf, left_key="lk", right_key="rk", left_ms="lms",
                                                 right_ms="rms", width_ms=width, how="left_anti").collect())
    matched = {a for a, _ in want}
    assert anti == sorted(i for _, _, i in left if i not in matched)


def test_left_interval_join_keeps_every_left_row_once_or_per_match(spark):
    rnd = random.Random(12)
    width = 5 * 3600 * 1000
    keys = ["K", "K", "K", "k1", "k2", None]
    left = [(rnd.choice(keys), BASE + rnd.randrange(3 * 86_400_000), i) for i in range(600)]
    right = [(rnd.choice(keys), BASE + rnd.randrange(3 * 86_400_000), i) for i in range(600)]
    # Rows exactly on the window's edges, on both sides of a left row.
    left.append(("k1", BASE + 86_400_000, 600))
    right += [("k1", BASE + 86_400_000 - width, 600), ("k1", BASE + 86_400_000 + width, 601),
              ("k1", BASE + 86_400_000 + width + 1, 602)]
    ldf = spark.createDataFrame(left, "lk string, lms long, li int")
    rdf = spark.createDataFrame(right, "rk string, rms long, ri int")
    got = sorted((r["li"], r["ri"] if r["ri"] is not None else -1)
                 for r in interval_join(ldf, rdf, left_key="lk", right_key="rk", left_ms="lms", right_ms="rms",
                                        width_ms=width, how="left").collect())
    want = []
    for a in left:
        hits = [b[2] for b in right if a[0] is not None and a[0] == b[0] and abs(a[1] - b[1]) <= width]
        want += [(a[2], h) for h in hits] or [(a[2], -1)]
    assert got == sorted(want)
    assert (600, 600) in got and (600, 601) in got and (600, 602) not in got
