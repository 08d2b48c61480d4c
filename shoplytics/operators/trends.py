"""When a channel's traffic left its course: breaks in weekly session counts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from shoplytics.operators.models import weekly_group_sessions

#: Weeks between two breaks at least.
SHORTEST = 6
#: How much better a break must explain the series than chance would; 1 is the Bayesian information criterion.
STRICTNESS = 2.0


def course_breaks(counts: np.ndarray, shortest: int = SHORTEST, strictness: float = STRICTNESS) -> list[int]:
    """Where straight lines through the logarithms of `counts` should begin anew, in order.

    Finds the division with the least squared error, when every further line costs
    as much as it would save on noise alone. The noise is judged from neighbouring
    values, and is at least that of counting. A steady rise or fall is no break.
    """
    n, y = len(counts), np.log1p(counts)
    if n < 2 * shortest:
        return []
    x = np.arange(n) - n / 2
    sums = np.vstack([np.zeros(5), np.cumsum(np.column_stack([x, y, x * x, x * y, y * y]), axis=0)])
    noise = max((np.median(np.abs(np.diff(y, 2))) / 0.6745) ** 2 / 6, np.mean(1 / (counts + 1)))
    price = strictness * 3 * np.log(n) * noise  # a line has a slope, a height and a beginning
    best, begin = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
    best[0] = 0
    for end in range(shortest, n + 1):
        starts = np.arange(end - shortest + 1)
        sx, sy, sxx, sxy, syy = (sums[end] - sums[starts]).T
        m = end - starts
        error = syy - sy**2 / m - (sxy - sx * sy / m) ** 2 / (sxx - sx**2 / m)
        total = best[starts] + error + price
        begin[end], best[end] = total.argmin(), total.min()
    breaks, at = [], begin[n]
    while at:
        breaks.append(int(at))
        at = begin[at]
    return breaks[::-1]


def traffic_change_points(sessions: DataFrame) -> DataFrame:
    """Weeks in which a channel's traffic broke with its trend.

    -> channel_group (null: no rule holds), week_start (the first week of the new
       course), sessions_before and sessions_after (weekly means of up to SHORTEST
       weeks on either side), change_pct

    A channel's first and last week are left out, as they are often incomplete.
    Weeks without sessions in between count as 0. Only one row per week and channel
    leaves the first aggregation.
    """

    def breaks(weekly: pd.DataFrame) -> pd.DataFrame:
        series = weekly.set_index(pd.to_datetime(weekly["week_start"]))["sessions"].sort_index().asfreq("7D", fill_value=0).iloc[1:-1]
        counts, rows = series.to_numpy(dtype=float), []
        for at in course_breaks(counts):
            before, after = counts[at - SHORTEST : at].mean(), counts[at : at + SHORTEST].mean()
            change = 100 * (after - before) / before if before else None
            rows.append((weekly["channel_group"].iloc[0], series.index[at].date(), before, after, change))
        return pd.DataFrame(rows, columns=["channel_group", "week_start", "sessions_before", "sessions_after", "change_pct"])

    return weekly_group_sessions(sessions).groupBy("channel_group").applyInPandas(
        breaks, "channel_group string, week_start date, sessions_before double, sessions_after double, change_pct double"
    )
