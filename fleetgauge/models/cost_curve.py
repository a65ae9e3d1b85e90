"""Fit a single daily cost series within a task: cost = trend x (1 + seasonal effects) + noise.

The model follows Taylor and Letham, "Forecasting at Scale" (2018). All terms are fitted for every series. The
priors are tight enough to keep a short or sparse series near its mean wherever there is little data.
"""

from typing import NamedTuple

import numpy as np

# Period in days and Fourier order of each seasonality.
SEASONS = {"yearly": (365.25, 10), "weekly": (7.0, 3), "monthly": (30.5, 5)}
# Number of candidate trend changepoints, and the leading fraction of the history they are spread over.
CHANGEPOINTS, CHANGEPOINT_RANGE = 25, 0.8
# Scale of the Laplace prior on slope changes, with time scaled by the history's length and cost by its maximum.
CHANGEPOINT_PRIOR = 0.05
# Standard deviations of the normal priors on the intercept (relative to maximum cost), annual growth (relative to
# mean cost) and each seasonality's first harmonic. The nth harmonic uses SEASON_PRIOR / n.
LEVEL_PRIOR = 5.0
GROWTH_PRIOR = 0.15
SEASON_PRIOR = 0.1
# A constant series is fitted exactly; this variance floor keeps its linear system solvable.
MIN_NOISE_VARIANCE = 1e-6
MAX_STEPS, TOLERANCE = 1000, 1e-7

CURVE_SCHEMA = (
    "start_inr double, slope_inr double, bends array<struct<day: int, slope_change: double>>, "
    + "".join(
        f"{season}_waves array<struct<harmonic: int, sine: double, cosine: double>>, "
        for season in SEASONS
    )
    + "noise_variance double, drift_variance double, converged boolean"
)


class Fit(NamedTuple):
    trend: np.ndarray
    waves: np.ndarray
    noise_variance: float
    converged: bool


def fit_curve(days: np.ndarray, costs: np.ndarray, changepoint_prior: float) -> dict:
    """Fit one series and return the fields of `CURVE_SCHEMA`, in rupees and days.

    `days` must hold at least two Unix epoch days in ascending order. `drift_variance` times the cube of the days
    ahead is the future trend's variance, assuming changepoints continue at the fitted frequency and magnitude.
    """
    span = days[-1] - days[0]
    scale = abs(costs).max() or 1.0
    num_eligible = max(int(len(days) * CHANGEPOINT_RANGE) - 1, 0)
    changepoints = days[
        np.linspace(0, num_eligible, min(CHANGEPOINTS, num_eligible) + 1)
        .round()
        .astype(int)[1:]
    ]
    ramps = np.maximum(days[:, None] - np.r_[days[0], changepoints], 0) / span
    harmonics = [
        (season, n, period)
        for season, (period, order) in SEASONS.items()
        for n in range(1, order + 1)
    ]
    angles = (
        2
        * np.pi
        * np.column_stack([n * (days % period) / period for _, n, period in harmonics])
    )
    slope_prior = (
        GROWTH_PRIOR * (abs(costs / scale).mean() or 1.0) * span / SEASONS["yearly"][0]
    )

    fit = fit_map_weights(
        np.column_stack([np.ones(len(days)), ramps]),
        np.hstack([np.sin(angles), np.cos(angles)]),
        costs / scale,
        np.array(
            [LEVEL_PRIOR, slope_prior, *[SEASON_PRIOR / n for _, n, _ in harmonics] * 2]
        ),
        changepoint_prior,
    )
    slope, *slope_changes = fit.trend[1:] * scale / span
    curve = {
        "start_inr": fit.trend[0] * scale,
        "slope_inr": slope,
        "bends": [
            {"day": day, "slope_change": delta}
            for day, delta in zip(changepoints, slope_changes)
            if delta
        ],
        "noise_variance": fit.noise_variance * scale**2,
        "drift_variance": 2
        / 3
        * np.abs(slope_changes).sum() ** 2
        / max(len(slope_changes), 1)
        / span,
        "converged": fit.converged,
    }
    for (season, n, _), sine, cosine in zip(harmonics, *fit.waves.reshape(2, -1)):
        curve.setdefault(f"{season}_waves", []).append(
            {"harmonic": n, "sine": sine, "cosine": cosine}
        )
    return curve


def fit_map_weights(
    trend_terms: np.ndarray,
    season_terms: np.ndarray,
    costs: np.ndarray,
    prior_stds: np.ndarray,
    changepoint_prior: float,
) -> Fit:
    """Find the joint MAP estimate of all weights using Gauss-Newton with step halving.

    The trend terms are the intercept, the slope and the changepoints. `prior_stds` holds the prior standard
    deviations of all weights except those of the changepoints.
    """
    n_trend = trend_terms.shape[1]
    precisions = np.insert(prior_stds**-2.0, 2, np.zeros(n_trend - 2))
    penalties = (precisions == 0) / changepoint_prior

    def compute_residuals(weights: np.ndarray) -> np.ndarray:
        return costs - trend_terms @ weights[:n_trend] * (
            1 + season_terms @ weights[n_trend:]
        )

    def compute_loss(weights: np.ndarray) -> float:
        return (
            (compute_residuals(weights) ** 2).sum() / variance + precisions @ weights**2
        ) / 2 + penalties @ abs(weights)

    weights, variance = np.zeros(len(precisions)), max(costs.var(), MIN_NOISE_VARIANCE)
    for _ in range(MAX_STEPS):
        trend = trend_terms @ weights[:n_trend]
        seasonality = 1 + season_terms @ weights[n_trend:]
        jacobian = np.hstack(
            [trend_terms * seasonality[:, None], season_terms * trend[:, None]]
        )
        residuals = compute_residuals(weights)
        gram = jacobian.T @ jacobian + np.diag(precisions * variance + 1e-10)
        candidate, is_solved = _solve_lasso(
            gram,
            jacobian.T @ (residuals + jacobian @ weights),
            penalties * variance,
            weights,
        )
        converged = (
            is_solved and abs(jacobian @ (candidate - weights)).max() < TOLERANCE
        )
        while compute_loss(candidate) > compute_loss(weights) * (1 + TOLERANCE):
            candidate = (weights + candidate) / 2
        weights, variance = candidate, max(
            np.mean(compute_residuals(candidate) ** 2), MIN_NOISE_VARIANCE
        )
        if converged:
            break
    return Fit(weights[:n_trend], weights[n_trend:], variance, bool(converged))


def _solve_lasso(
    gram: np.ndarray, moments: np.ndarray, penalties: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Minimise w'Gw / 2 - m'w + sum(penalty x |w|) with the active-set method, warm-started from `weights`.

    Return the solution and whether it converged. Inactive weights are exactly 0, so the trend has changepoints
    only where the data support them.
    """
    signs = np.sign(weights) * (penalties > 0)
    for _ in range(20 * len(weights)):
        active = (signs != 0) | (penalties == 0)
        candidate = np.zeros_like(weights)
        candidate[active] = np.linalg.solve(
            gram[np.ix_(active, active)], (moments - penalties * signs)[active]
        )
        if len(zero_crossings := np.flatnonzero(candidate * signs < 0)):
            step_sizes = weights[zero_crossings] / (
                weights[zero_crossings] - candidate[zero_crossings]
            )
            weights = weights + step_sizes.min() * (candidate - weights)
            signs[zero_crossings[step_sizes.argmin()]] = 0
            continue
        weights = candidate
        neg_gradient = (moments - gram @ candidate) * ~active
        entering_index = np.argmax(abs(neg_gradient) - penalties)
        if abs(neg_gradient[entering_index]) <= penalties[entering_index] * (
            1 + TOLERANCE
        ):
            return weights, True
        signs[entering_index] = np.sign(neg_gradient[entering_index])
    return weights, False
