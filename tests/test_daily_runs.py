"""Steps are tried again, counted, and never repeated once they are done."""

import datetime as dt

import pytest

from vacancy_analytics.plans.daily_runs import Step, finished_steps, run_steps


def test_a_run_goes_on_where_it_failed(spark, tmp_path):
    calls, faults, day = [], {"a": 0, "b": 1, "c": 2}, dt.date(2026, 1, 5)

    def step(name):
        def work():
            calls.append(name)
            spark.range(1).write.mode("append").parquet(f"{tmp_path}/{name}")
            if calls.count(name) <= faults[name]:
                raise ValueError(f"{name} made to fail")
        return Step(work, lambda: spark.read.schema("id long").parquet(f"{tmp_path}/{name}") if calls.count(name) else spark.range(0))

    ledger, steps = str(tmp_path / "ledger"), {name: step(name) for name in "abc"}
    with pytest.raises(ValueError, match="c made to fail"):
        run_steps(spark, ledger, day, steps)
    assert calls == ["a", "b", "b", "c", "c"]
    run_steps(spark, ledger, day, steps)
    run_steps(spark, ledger, day, steps)
    assert calls == ["a", "b", "b", "c", "c", "c"]
    assert {(r["step"], r["attempts"], r["rows_stored"]) for r in finished_steps(spark, ledger).collect()} == {("a", 1, 1), ("b", 2, 2), ("c", 1, 1)}
