"""The cumulative follow-up curve agrees with the seven-day rate and never falls."""

import os

from careflow import jobs


def test_curve_meets_the_monthly_rate_at_day_seven(spark, data_root):
    root = os.path.join(data_root, "odd")
    curve = {(r.month, r.day): (r.visits, r.followed_up, r.share) for r in jobs.follow_up_cumulative_curve(spark, root).collect()}
    rates = {r.month: (r.visits, r.successes, r.rate) for r in jobs.monthly_follow_up_rate(spark, root).collect()}
    assert rates and {m: curve[m, 7] for m in rates} == rates
    assert set(curve) == {(m, day) for m in rates for day in range(31)}
    assert all(curve[m, day][1] <= curve[m, day + 1][1] for m in rates for day in range(30))
