"""Request answers: requests meet prices by place."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pricemart import jobs


def test_both_orders_of_nearby_answers_share_one_timeline(spark, table_root):
    plan = jobs.answer_nearby_requests(spark, table_root)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [stationcode") == 1
