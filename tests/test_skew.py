"""Heavy keys: results stay exact when one user holds a third of the rows (made-up data)."""

import datetime as dt
import random

import pandas as pd

from growthlens.operators import revenue as rv
from growthlens.operators.engagement import active_users
from growthlens.sources.tables import SCHEMAS


def test_payment_numbering_with_a_heavy_user(spark):
    rng = random.Random(5)
    rows = []
    start = dt.datetime(2025, 12, 1)
    for pid in range(1, 1501):
        user = 1 if pid % 3 == 0 else rng.randint(2, 60)
        ts = start + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 40) // 30 * 30)
        amount = rng.choice([19900, 19900, 49900])
        rows.append((pid, user, ts, amount, "30", "SUCCESS", "UPI", "NEW", "gw_a"))
    df = spark.createDataFrame(rows, SCHEMAS["payments"]).repartition(7)
    got = {r["payment_id"]: r["payment_no"] for r in rv.number_payments(df).collect()}
    pdf = pd.DataFrame(rows, columns=[f.name for f in SCHEMAS["payments"].fields])
    pdf = pdf.sort_values(["user_id", "created_at_ist", "amount", "payment_id"])
    pdf["n"] = pdf.groupby("user_id").cumcount() + 1
    assert got == dict(zip(pdf["payment_id"], pdf["n"]))


def test_active_users_with_a_heavy_user(spark):
    rng = random.Random(9)
    as_of = dt.date(2026, 3, 5)
    rows = []
    for eid in range(1, 3001):
        user = 7 if eid % 3 == 0 else rng.randint(100, 400)
        day = as_of - dt.timedelta(days=rng.randint(0, 130))
        ts = dt.datetime(day.year, day.month, day.day, rng.randint(0, 23))
        rows.append((eid, user, "app_open", ts, ts + dt.timedelta(hours=1), None, None, None))
    df = spark.createDataFrame(rows, SCHEMAS["activity"])
    got = {r["dt"]: (r["dau"], r["wau"], r["mau"]) for r in active_users(df, as_of).collect()}
    days = {}
    for _, user, _, ts, *_ in rows:
        days.setdefault(ts.date(), set()).add(user)
    for k in range(90):
        d = as_of - dt.timedelta(days=k)

        def window(n):
            users = set()
            for j in range(n):
                users |= days.get(d - dt.timedelta(days=j), set())
            return len(users)

        assert got[d] == (window(1), window(7), window(30))
