"""Tables spread onto days outgrow the files they come from, so no plan may send them whole to every machine."""

import pytest
from shelfwise.plans import competitor, pricing
from shelfwise.plans import demand as plans


def sent_whole(df) -> list[str]:
    """The parts of the plan that are broadcast, as text."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    parts = []
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            end = next((j for j in range(i + 1, len(lines)) if depth[j] <= depth[i]), len(lines))
            parts.append("\n".join(lines[i:end]))
    return parts


@pytest.mark.parametrize("query", [
    pricing.daily_shelf_price,
    plans.price_response,
    competitor.competitor_price_gap,
    competitor.competitor_price_index,
    competitor.competitor_undercut_alerts,
    plans.expected_demand,
    plans.demand_baseline_residuals,
    plans.find_stockouts,
    pricing.price_compliance,
])
def test_days_are_not_sent_whole(spark, sf0001, query):
    assert not [part for part in sent_whole(query(spark, sf0001)) if "explode(sequence" in part or "Generate" in part]
