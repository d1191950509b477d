"""Poisson regression with a single predictor. Runs on executors, on one station's daily rows."""

import numpy as np


def fit(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Return the maximum likelihood intercept and slope for counts `y` with mean exp(intercept + slope * x).

    At the maximum, the mean of x weighted by the fitted counts equals its mean weighted by the observed
    counts. The former increases with the slope, so bisection finds the slope and cannot diverge. The
    positive counts must not all have the same x.
    """
    x_mean = np.average(x, weights=y)
    x_centred = x - x_mean

    def exceeds_optimum(slope: float) -> bool:
        exponents = slope * x_centred
        return x_centred @ np.exp(exponents - exponents.max()) > 0

    low, high = -1.0, 1.0
    while exceeds_optimum(low) or not exceeds_optimum(high):
        low, high = 2 * low, 2 * high
    while high - low > 1e-14 * max(1.0, abs(high)):
        mid = (low + high) / 2
        low, high = (low, mid) if exceeds_optimum(mid) else (mid, high)
    return (
        float(np.log(y.sum()) - np.logaddexp.reduce(high * x_centred) - high * x_mean),
        high,
    )
