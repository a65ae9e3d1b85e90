import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.models import cost_curve
from fleetgauge.models.cost_curve import (
    CHANGEPOINT_PRIOR,
    SEASONS,
    fit_curve,
    fit_map_weights,
)


def test_fitted_weights_are_local_maximum_of_posterior():
    rng = np.random.default_rng(0)
    time = np.linspace(0, 1, 400)
    trend_terms = np.column_stack(
        [
            np.ones(400),
            *(
                np.maximum(time - changepoint, 0)
                for changepoint in np.arange(0, 0.8, 0.1)
            ),
        ]
    )
    seasonal_terms = np.column_stack([np.sin(60 * time), np.cos(60 * time)])
    costs = (0.5 + 0.4 * np.maximum(time - 0.4, 0)) * (
        1 + 0.2 * np.sin(60 * time)
    ) + rng.normal(0, 0.03, 400)
    prior_scales = np.array([5.0, 0.1, 0.1, 0.05])
    fit = fit_map_weights(
        trend_terms, seasonal_terms, costs, prior_scales, CHANGEPOINT_PRIOR
    )
    trend_weights, fourier_weights, variance, converged = fit

    def negative_log_posterior(weights: np.ndarray) -> float:
        linear_weights, changepoint_weights, seasonal_weights = np.split(
            weights, [2, len(trend_weights)]
        )
        residuals = costs - trend_terms @ weights[: len(trend_weights)] * (
            1 + seasonal_terms @ seasonal_weights
        )
        sum_of_squares = (
            residuals @ residuals / variance
            + ((np.r_[linear_weights, seasonal_weights] / prior_scales) ** 2).sum()
        )
        return sum_of_squares / 2 + abs(changepoint_weights).sum() / CHANGEPOINT_PRIOR

    fitted_weights = np.r_[trend_weights, fourier_weights]
    perturbations = (
        np.vstack(
            [
                np.eye(len(fitted_weights)),
                -np.eye(len(fitted_weights)),
                rng.normal(size=(200, len(fitted_weights))),
            ]
        )
        * 1e-4
    )
    assert min(
        negative_log_posterior(fitted_weights + delta) for delta in perturbations
    ) > negative_log_posterior(fitted_weights)
    assert (
        variance == pytest.approx(0.03**2, rel=0.15)
        and (trend_weights == 0).any()
        and converged
    )


def test_fit_reports_non_convergence_at_max_steps(monkeypatch):
    monkeypatch.setattr(cost_curve, "MAX_STEPS", 2)
    assert not fit_curve(np.arange(100), np.arange(100.0) % 7 + 5, CHANGEPOINT_PRIOR)[
        "converged"
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.integers(-1000, 40_000),
        st.sampled_from([0.0, 5.0]) | st.floats(-1e12, 1e12),
        min_size=2,
    )
)
def test_fit_converges_to_finite_parameters_for_any_series_of_two_or_more_days(series):
    days, costs = map(np.array, zip(*sorted(series.items())))
    curve = fit_curve(days, costs, CHANGEPOINT_PRIOR)
    assert curve["converged"]
    components = [
        *curve.pop("bends"),
        *(
            fourier_term
            for season in SEASONS
            for fourier_term in curve.pop(f"{season}_waves")
        ),
        curve,
    ]
    assert np.isfinite(
        [value for component in components for value in component.values()]
    ).all()
