"""Physical plans: filters and column pruning reach the Parquet scan, the game
catalog is broadcast, and no plan holds a Python UDF or a cartesian product."""

from __future__ import annotations

import inspect

import pytest

from wager_analytics.plans import checks, reports
from wager_analytics.sources.tables import open_tables
from wager_analytics.operators import reports as R


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    (name, fn)
    for module in (reports, checks)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__ and not name.startswith("_")
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
def test_no_python_udf_or_cartesian(spark, small_root, name, job):
    plan = plan_of(job(spark, small_root))
    for bad in FORBIDDEN:
        assert bad not in plan, (name, bad)


def test_filter_and_columns_reach_the_scan(spark, small_root):
    t = open_tables(spark, small_root)
    plan = plan_of(R.top_settled_wagerers(t.bets))
    assert "PushedFilters: [In(bet_status" in plan or "PushedFilters: [IsNotNull(bet_status), In(bet_status" in plan
    assert "ReadSchema: struct<player_id:string,bet_amount:decimal(18,2),bet_status:string>" in plan


def test_game_catalog_is_broadcast(spark, small_root):
    t = open_tables(spark, small_root)
    plan = plan_of(R.top_games_by_revenue(t.bets, t.games))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_bets_are_aggregated_before_the_player_join(spark, small_root):
    t = open_tables(spark, small_root)
    plan = R.top_players(t.bets, t.players)._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join Inner")
    assert "Aggregate [player_id" in plan[join_at:]
