"""Physical plans: pushdown, limits before shuffles, no per-row Python."""

from __future__ import annotations

import pytest

from adledger.plans import queries


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_single_user_lookup_pushes_key_prefix(spark, sf_dir):
    text = plan_text(queries.recent_events(spark, sf_dir))
    assert "StringStartsWith(row_key,user_100#)" in text


def test_scan_from_key_pushes_lower_bound(spark, sf_dir):
    text = plan_text(queries.scan_from_key(spark, sf_dir))
    assert "GreaterThanOrEqual(row_key,user_10#)" in text


def test_per_user_limit_runs_before_the_shuffle(spark, sf_dir):
    text = plan_text(queries.recent_events_per_user(spark, sf_dir))
    lines = [line.strip() for line in text.splitlines()]
    partial = next(i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line)
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(user_id" in line)
    # Printed top-down: the partial limit sits below (after) the exchange.
    assert partial > exchange


@pytest.mark.parametrize(
    "name",
    [n for n in dir(queries) if not n.startswith("_") and callable(getattr(queries, n)) and n.islower()
     and n not in {"literal_profile_scan", "configure"} and getattr(getattr(queries, n), "__module__", "") == queries.__name__],
)
def test_no_row_at_a_time_python(spark, sf_dir, name):
    text = plan_text(getattr(queries, name)(spark, sf_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
