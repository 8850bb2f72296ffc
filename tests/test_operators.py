"""Operators against brute-force versions on random or odd inputs (all rows made up)."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from seatwise.operators.asof import daily_rates
from seatwise.operators.intervals import interval_join
from seatwise.operators.monthly_state import company_month_panel, month_end_totals, monthly_winners
from seatwise.operators.sessions import sessionize
from seatwise.operators.spine import month_spine

START, END = dt.date(2024, 1, 1), dt.date(2024, 12, 31)


def _month_ends():
    out, m = [], dt.date(2024, 1, 1)
    while m <= END:
        nxt = dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)
        out.append(nxt - dt.timedelta(days=1))
        m = nxt
    return out


def _random_changes(seed: int, n: int = 400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        company = rnd.choice([None, 1, 2, 3, 4, 5, 6])
        date = None if rnd.random() < 0.05 else dt.date(2023, 10, 1) + dt.timedelta(days=rnd.randrange(500))
        value = rnd.choice([None, 0.0, 0.0, 10.0, 25.5, 100.0, -5.0, 250.25])
        rows.append((company, date, value, rnd.choice([None, i, i, i])))
    return rows


def _brute_state(rows, month_end):
    state = {}
    for company, date, value, eid in rows:
        if date is None or date > month_end:
            continue
        key = (date, 2 if value == 0 else (1 if value is not None else 0), -1 if eid is None else eid)
        if company not in state or key > state[company][0]:
            state[company] = (key, value)
    return {c: v for c, (k, v) in state.items()}


def test_month_end_state_matches_brute_force(spark):
    rows = _random_changes(3)
    df = spark.createDataFrame(rows, "company_id int, effective_date date, new_mrr double, subscription_event_id int")
    winners = monthly_winners(df, START, END)
    totals = {r.month_end: r for r in month_end_totals(spark, winners, START, END).collect()}
    panel = {(r.month_end, r.company_id): r.value for r in company_month_panel(spark, winners, START, END).collect()}
    for me in _month_ends():
        state = _brute_state(rows, me)
        assert {c: v for (m, c), v in panel.items() if m == me} == state
        if not state:
            assert me not in totals
            continue
        values = [v for v in state.values() if v is not None]
        t = totals[me]
        assert t.states == len(state) and t.active == sum(1 for v in values if v > 0)
        assert (t.value_sum is None) == (not values)
        if values:
            assert abs(t.value_sum - sum(values)) < 1e-9


def test_month_spine_bounds(spark):
    s = [r.month_end for r in month_spine(spark, dt.date(2023, 7, 15), dt.date(2026, 6, 30)).collect()]
    assert len(s) == 36 and s[0] == dt.date(2023, 7, 31) and s[-1] == dt.date(2026, 6, 30)


def test_sessions_match_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    base = dt.datetime(2024, 3, 1, 22, 0, 0)
    for company in (1, 2, 3):
        t = base
        for _ in range(300):
            t += dt.timedelta(minutes=rnd.choice([0, 1, 5, 29, 30, 31, 90, 600]), seconds=rnd.choice([0, 0, 1]))
            rows.append((company, t, rnd.choice([None, 0.25, 1.0]), rnd.choice(["A", "B", None])))
    df = spark.createDataFrame(rows, "company_id int, usage_at timestamp_ntz, credit_amount double, usage_category string")
    got = sorted((r.company_id, r.session_start, r.session_end, r.events, r.categories)
                 for r in sessionize(df, 30).collect())
    expected = []
    for company in (1, 2, 3):
        pts = sorted((r for r in rows if r[0] == company), key=lambda r: r[1])
        sessions = []
        for r in pts:
            if not sessions or r[1] - sessions[-1][-1][1] > dt.timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(r)
        for s in sessions:
            expected.append((company, s[0][1], s[-1][1], len(s), len({x[3] for x in s if x[3] is not None})))
    assert got == sorted(expected)


def test_daily_rates_as_of(spark):
    rates = [
        (dt.date(2024, 1, 5), " eur", "GBP", 0.80, dt.datetime(2024, 1, 5, 16)),
        (dt.date(2024, 1, 5), "EUR", "GBP", 0.81, dt.datetime(2024, 1, 5, 18)),
        (dt.date(2024, 1, 8), "EUR", "GBP", 0.82, dt.datetime(2024, 1, 8, 16)),
    ]
    fx = spark.createDataFrame(rates, "rate_date date, currency string, quote_currency string, rate_to_gbp double, "
                                      "published_at timestamp_ntz")
    got = {r.rate_day: r.rate_to_gbp for r in daily_rates(fx, dt.date(2024, 1, 10)).collect()}
    assert dt.date(2024, 1, 4) not in got
    assert got[dt.date(2024, 1, 5)] == 0.81 and got[dt.date(2024, 1, 7)] == 0.81
    assert got[dt.date(2024, 1, 8)] == 0.82 and got[dt.date(2024, 1, 10)] == 0.82 and len(got) == 6


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    from seatwise import Lifecycle

    lc = Lifecycle.from_dir(spark, sf_small)
    base = sorted(lc.fct_mrr_monthly.collect())
    shuffled = Lifecycle(spark, lc.raw_customers.repartition(7), lc.raw_events.repartition(5, F.rand(1)),
                         lc.raw_usage.repartition(3))
    assert sorted(shuffled.fct_mrr_monthly.collect()) == base


def test_sliced_numbering_matches_ordering(spark):
    """Numbers within groups form 1..n in (created_at, id) order, nulls last, over all slices."""
    from seatwise.operators.keyed import number_within_slices

    rnd = random.Random(5)
    rows = []
    for i in range(600):
        key = rnd.choice([None, "a", "b"])
        created = rnd.choice([None, 1, 2, 2, 3])
        ident = rnd.choice([None, 7, 7, 8, i])
        rows.append((key, created, ident, i))
    rows += [("hot", 5, 5, 10_000 + i) for i in range(50)]
    df = spark.createDataFrame(rows, "k string, created int, ident int, tag int")
    out = number_within_slices(df, ["k"], F.floor(F.col("created") / 2), ["created", "ident"], "n").collect()
    assert len(out) == len(rows)

    def sort_key(r):
        return (r.created is None, r.created or 0, r.ident is None, r.ident or 0)

    groups = {}
    for r in out:
        groups.setdefault(r.k, []).append(r)
    for members in groups.values():
        assert sorted(r.n for r in members) == list(range(1, len(members) + 1))
        ordered = sorted(members, key=lambda r: r.n)
        assert [sort_key(r) for r in ordered] == sorted(sort_key(r) for r in members)


def test_named_operators(spark):
    from seatwise.functions.money import normalise_currency
    from seatwise.functions.text import normalise_categoricals
    from seatwise.operators.intervals import last_event_before, trailing_activity
    from seatwise.operators.keyed import flag_duplicates
    from seatwise.operators.monthly_state import state_as_of

    df = spark.createDataFrame([(" eur ", 100.0, " SCHOOL ", "  "), ("GBP", 10.0, "further  education", "x")],
                               "currency string, amt double, industry string, owner string")
    out = normalise_currency(normalise_categoricals(df, {"industry": "title", "owner": "blank_to_null"}), ["amt"], 0.86)
    assert [(r.industry, r.owner, r.amt_gbp) for r in out.collect()] == [
        ("School", None, 86.0), ("Further  Education", "x", 10.0)]

    anchors = spark.createDataFrame([(1, 10), (2, None)], "k int, a int")
    ev = spark.createDataFrame([(1, 9), (1, 11), (2, 50)], "k int, t int")
    assert sorted((r.k, r.last) for r in last_event_before(anchors, ev, "k", "a", "t", "last").collect()) == [
        (1, 9), (2, 50)]

    daily = spark.createDataFrame([(1, 1, 2), (1, 5, 3), (2, 9, 1)], "k int, d int, n int")
    ta = trailing_activity(daily, "k", "d", F.lit(2), F.lit(9), {"events": F.sum("n")})
    assert sorted((r.k, r.events) for r in ta.collect()) == [(1, 3), (2, 1)]

    dup = spark.createDataFrame([(1, 2, 10), (1, 1, 11), (2, None, 12)], "k int, c int, id int")
    flags = {r.id: (r.event_instance_number, r.is_probable_duplicate) for r in flag_duplicates(dup.withColumn("c", F.timestamp_seconds("c")), ["k"], ["c"]).collect()}
    assert flags == {11: (1, False), 10: (2, True), 12: (1, False)}

    ch = spark.createDataFrame([(1, dt.date(2024, 2, 10), 5.0, 1)],
                               "company_id int, effective_date date, new_mrr double, subscription_event_id int")
    st = state_as_of(spark, ch, START, END).collect()
    assert len(st) == 11 and all(r.value == 5.0 for r in st)


def test_interval_join_matches_all_pairs(spark):
    rng = random.Random(4)
    day = dt.date(1969, 6, 1)
    events = [(rng.choice([1, 1, 1, 2, None]), day + dt.timedelta(days=rng.randrange(9000)), i) for i in range(400)]
    events += [(1, None, 400), (1, day, 401), (1, day, 402)]
    periods = [(None, day, day, 0), (1, None, day, 1), (1, day, None, 2), (1, day + dt.timedelta(days=1), day, 3), (3, day, day, 4), (1, day, day, 5)]
    for length in (0, 6, 31, 32, 33, 400, 4095, 4096, 4097, 8000, 2_900_000):
        for _ in range(2):
            start = day + dt.timedelta(days=rng.randrange(900))
            periods.append((rng.choice([1, 2]), start, start + dt.timedelta(days=length), len(periods)))
    found = interval_join(
        spark.createDataFrame(periods, "k int, s date, e date, period int"), spark.createDataFrame(events, "k int, t date, event int"), "k", "s", "e", "t"
    ).collect()
    expected = [(p, i) for k, s, e, p in periods for key, t, i in events if None not in (k, s, e, t) and k == key and s <= t <= e]
    assert sorted((r.period, r.event) for r in found if r.event is not None) == sorted(expected)
    assert {r.period for r in found} == set(range(len(periods)))
