"""Per-series forecast fits in NumPy, run inside Spark tasks.

Spark groups the history by series key and hands each series to one of these
functions (through ``applyInPandas`` or a table function). A series is one row
per hour, so its size is bounded by the hours of history, not by call volume.

Two models share one signature, ``fit(t, y) -> predict(t_future)``, with ``t`` in
epoch hours:

* ``linear_weekly``: least-squares line plus the mean residual per hour of the
  UTC week (the native Spark forecast computes the same numbers).
* ``additive``: ridge fit of a piecewise-linear trend with daily and weekly
  Fourier terms, the additive decomposition of Taylor and Letham (2018), from the last
  change of level on.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from decimal import ROUND_HALF_UP, Decimal

import numpy as np

HOURS_PER_WEEK = 168
# 1970-01-01 00:00 UTC was a Thursday, 72 hours after the Monday that starts its week.
EPOCH_HOUR_OF_WEEK = 72

Predictor = Callable[[np.ndarray], np.ndarray]


def hour_of_week(t: np.ndarray) -> np.ndarray:
    """Slot 0..167 of epoch hours, Monday 00:00 UTC being 0."""
    return ((np.floor(t).astype(np.int64) + EPOCH_HOUR_OF_WEEK) % HOURS_PER_WEEK).astype(np.int64)


def fit_line(t: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Least-squares slope and intercept of ``y`` on ``t``; the mean when ``t`` is constant."""
    tm = float(t.mean())
    ym = float(y.mean())
    dt = t - tm
    sxx = float(np.dot(dt, dt))
    if sxx == 0.0:
        return 0.0, ym
    slope = float(np.dot(dt, y - ym)) / sxx
    return slope, ym - slope * tm


def fit_linear_weekly(t: np.ndarray, y: np.ndarray) -> Predictor:
    """Line plus the mean residual of each hour-of-week slot (0 for unseen slots)."""
    slope, intercept = fit_line(t, y)
    resid = y - (intercept + slope * t)
    slots = hour_of_week(t)
    sums = np.bincount(slots, weights=resid, minlength=HOURS_PER_WEEK)
    counts = np.bincount(slots, minlength=HOURS_PER_WEEK)
    season = np.divide(sums, counts, out=np.zeros(HOURS_PER_WEEK), where=counts > 0)

    def predict(tf: np.ndarray) -> np.ndarray:
        return intercept + slope * tf + season[hour_of_week(tf)]

    return predict


def _fourier(t: np.ndarray, period: float, order: int) -> np.ndarray:
    k = np.arange(1, order + 1)
    angle = 2.0 * np.pi * np.outer(t, k) / period
    return np.hstack([np.sin(angle), np.cos(angle)])


def level_changes(t: np.ndarray, y: np.ndarray, least_days: int = 14, penalty: float = 8.0) -> list[float]:
    """Hours from which the daily level of a series is another than before, by binary segmentation.

    A change must explain more of the squared error than ``penalty`` times the variance that is
    left, times the log of the days. Both sides keep ``least_days`` days or more.
    """
    day = np.floor(t / 24.0).astype(np.int64)
    first = int(day.min())
    rows = np.bincount(day - first)
    mean = np.bincount(day - first, y) / np.maximum(rows, 1)
    found, open_parts = [], [(0, len(mean))]
    while open_parts:
        start, end = open_parts.pop()
        size = end - start
        if size < 2 * least_days:
            continue
        part = mean[start:end]
        cut = np.arange(least_days, size - least_days + 1)
        sums = np.cumsum(part)
        left, right = sums[cut - 1] / cut, (sums[-1] - sums[cut - 1]) / (size - cut)
        gain = cut * (size - cut) / size * (left - right) ** 2
        best = int(np.argmax(gain))
        rest = part - np.where(np.arange(size) < cut[best], left[best], right[best])
        if gain[best] > penalty * math.log(size) * max(float(rest.var()), 1e-9):
            change = start + int(cut[best])
            found.append(24.0 * (first + change))
            open_parts += [(start, change), (change, end)]
    return sorted(found)


def fit_additive(
    t: np.ndarray,
    y: np.ndarray,
    changepoints: int = 10,
    changepoint_range: float = 0.8,
    daily_order: int = 4,
    weekly_order: int = 3,
    trend_penalty: float = 0.05,
    season_penalty: float = 1e-4,
) -> Predictor:
    """Ridge fit of trend (line plus hinge changepoints) and daily and weekly seasonality.

    Time is scaled to [0, 1] over the history. Changepoints sit evenly in the first
    ``changepoint_range`` of it; hinge and seasonal coefficients are shrunk by
    penalties proportional to the number of rows. One-row and constant-time series
    fall back to the mean. Rows before the last change of level are left out, so that months
    without calls before a service began, or a few mistyped dates, don't bend the trend.
    """
    changes = level_changes(t, y)
    if changes:
        t, y = t[t >= changes[-1]], y[t >= changes[-1]]
    n = len(t)
    t0 = float(t.min())
    span = float(t.max()) - t0
    if n < 2 or span == 0.0:
        mean = float(y.mean())
        return lambda tf: np.full(len(tf), mean)
    cps = np.linspace(0.0, changepoint_range, changepoints + 2)[1:-1] if changepoints > 0 else np.array([])

    def design(tt: np.ndarray) -> np.ndarray:
        s = (tt - t0) / span
        cols = [np.ones_like(s), s]
        hinge = np.maximum(0.0, s[:, None] - cps[None, :]) if len(cps) else np.empty((len(s), 0))
        return np.hstack(
            [np.column_stack(cols), hinge, _fourier(tt, 24.0, daily_order), _fourier(tt, 168.0, weekly_order)]
        )

    x = design(t)
    penalty = np.concatenate(
        [
            np.zeros(2),
            np.full(len(cps), trend_penalty * n),
            np.full(x.shape[1] - 2 - len(cps), season_penalty * n),
        ]
    )
    beta = np.linalg.solve(x.T @ x + np.diag(penalty), x.T @ y)
    return lambda tf: design(tf) @ beta


MODELS: dict[str, Callable[[np.ndarray, np.ndarray], Predictor]] = {
    "linear_weekly": fit_linear_weekly,
    "additive": fit_additive,
}


def future_hours(last_hour: float, end_hour: float) -> np.ndarray:
    """Epoch hours after ``last_hour`` and before ``end_hour``."""
    return np.arange(np.floor(last_hour) + 1.0, np.ceil(end_hour), 1.0)


def normal_quantile(p: float) -> float:
    """Standard normal quantile by bisection on the error function (no SciPy needed)."""
    lo, hi = -10.0, 10.0
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if 0.5 * (1.0 + math.erf(mid / math.sqrt(2.0))) < p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2.0


def round_half_up(x: float, digits: int = 2) -> float:
    """Round the shortest decimal text of ``x`` half up, as SQL ``round`` on a double does."""
    if not np.isfinite(x):
        return float(x)
    quantum = Decimal(1).scaleb(-digits)
    return float(Decimal(repr(float(x))).quantize(quantum, rounding=ROUND_HALF_UP))
