"""Raking cells to their targets."""

from __future__ import annotations

from seatwise.llm import mixing


def test_rounds_of_raking_need_no_joins(spark, monkeypatch):
    cells = spark.createDataFrame(
        [("a", "x", "p", 10, 10.0), ("a", "y", "q", 30, 30.0), ("b", "x", "q", 40, 40.0), ("b", "y", "p", 20, 20.0)],
        "source string, lang string, topic string, tokens long, weight double",
    )
    wanted = {
        name: spark.createDataFrame([(value, 0.5) for value in values], f"{name} string, target double")
        for name, values in {"source": "ab", "lang": "xy", "topic": "pq"}.items()
    }
    plans, stored = [], mixing.stored

    def noted(df, name):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return stored(df, name)

    monkeypatch.setattr(mixing, "stored", noted)
    raked = mixing.raked_cells(cells, wanted, 0.001, 12)
    for name in wanted:
        assert all(abs(row["sum(weight)"] - 0.5) < 0.01 for row in raked.groupBy(name).sum("weight").collect())
    assert len(plans) > 1 and not any("Join" in plan for plan in plans[1:])
