"""Operators stay exact when one key holds a large share of the rows."""

import datetime as dt
import random

from reelcat import schemas
from reelcat.operators import credits
from tests import golden


def _skewed_credits(spark):
    # Made-up landings: movie 1 lands 300 times over 30 days (a third of all
    # rows), movies 2..301 land twice each; casts drift between landings.
    rng = random.Random(7)
    pool = [golden.person(f"P{i}", i) for i in range(40)]
    rows = []
    start = dt.datetime(2024, 1, 1, 0, 30)
    for k in range(300):
        cast = rng.sample(pool, rng.randint(0, 6))
        rows.append(golden.credits_row(1, cast, landed=start + dt.timedelta(hours=2.4 * k)))
    for movie in range(2, 302):
        for k in range(2):
            cast = rng.sample(pool, rng.randint(1, 4))
            rows.append(golden.credits_row(movie, cast, landed=start + dt.timedelta(days=k, minutes=movie)))
    return rows, spark.createDataFrame(rows, schemas.CREDITS)


def test_cast_changes_for_a_hot_movie(spark):
    rows, df = _skewed_credits(spark)
    by_id = {}
    for r in rows:
        by_id.setdefault(r["id"], []).append(r)
    expected = set()
    for movie, landings in by_id.items():
        landings.sort(key=lambda r: r["landed_at"])
        prev = None
        for r in landings:
            names = {m["original_name"] for m in r["cast"] or []}
            if prev is not None and names != prev:
                expected.add((movie, r["landed_at"], tuple(sorted(names - prev)), tuple(sorted(prev - names))))
            prev = names
    got = {
        (r.id, r.landed_at, tuple(r.added), tuple(r.removed)) for r in credits.credits_changes(df).collect()
    }
    assert got == expected
    assert sum(1 for g in got if g[0] == 1) > 100


def test_latest_credits_for_a_hot_movie(spark):
    rows, df = _skewed_credits(spark)
    latest = {}
    for r in rows:
        if r["id"] not in latest or r["landed_at"] > latest[r["id"]]["landed_at"]:
            latest[r["id"]] = r
    got = {r.id: (r.landed_at, r.cast_size) for r in credits.credits_latest(df).collect()}
    assert got == {k: (v["landed_at"], len(v["cast"] or [])) for k, v in latest.items()}
