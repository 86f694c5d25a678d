"""Daily funds and features against SQL that looks at every day and bet."""

from __future__ import annotations

import pytest
from compare import assert_same
from datasets import duck_connect

from wager_analytics.operators import days
from wager_analytics.plans import checks

STATED = {
    "daily_player_funds": days.DAILY_PLAYER_FUNDS_SQL,
    "player_daily_features": days.PLAYER_DAILY_FEATURES_SQL,
}


@pytest.mark.parametrize("name", STATED)
def test_days_match_sql(spark, root, name):
    assert_same(getattr(checks, name)(spark, root), duck_connect(root), STATED[name])
