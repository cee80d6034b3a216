"""NumPy kernels that run on executors over batches of pre-aggregated rows.

This module is pickled by value and shipped with the tasks, so executors do not need the package
installed. It must therefore not import any other module from the package.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Prior standard deviations (log scale) for a product line's intercept, annual trend, and the
# cosine and sine terms of its annual and semiannual seasonality.
_PRIOR_STDDEV = np.array([100.0, 0.15, 0.4, 0.4, 0.07, 0.07])
# Order lines cluster within orders and vary in size, so several count as one independent sale.
_LINES_PER_SALE = 4.0
# Irreducible relative noise per month, regardless of data volume.
_MONTH_NOISE = 0.1
# A product line is treated as unavailable during a gap with at least this many expected sales.
_GAP_THRESHOLD = 5.0
_OUTLIER_DEVIATIONS = 3.0
# Half-life, in months, of the exponentially decaying sample weights.
_HALF_LIFE = 48
_CONVERGENCE_TOLERANCE = 1e-5
_FIT_STEPS = 5000


def seasonal_forecast(
    revenue: np.ndarray, lines: np.ndarray, months_back: np.ndarray, horizon: int
) -> np.ndarray:
    """Forecast ``horizon`` months for each row of monthly ``revenue``.

    ``lines`` holds the order line counts, and ``months_back`` each column's offset from the last
    month. Each row gets its own log-linear model of trend and seasonality, fitted as a
    quasi-Poisson regression. Priors shrink sparse series towards a constant, outliers have limited
    influence, months in which a product line was unavailable are excluded, and discontinued
    product lines are forecast as 0.
    """
    revenue = np.maximum(revenue, 0.0)
    avg_line_value = revenue.sum(axis=1, keepdims=True) / np.maximum(
        lines.sum(1, keepdims=True), 1
    )
    avg_sale_value = np.maximum(avg_line_value * _LINES_PER_SALE, 1e-9)
    sales = revenue / avg_sale_value

    sales_rate = sales.sum(axis=1) / np.maximum(
        (lines.cumsum(axis=1) > 0).sum(axis=1), 1
    )
    is_available = sales_rate[:, None] * _gap_lengths(lines > 0) < _GAP_THRESHOLD
    coefs = _fit_log_linear(
        sales,
        is_available * 0.5 ** (months_back / _HALF_LIFE),
        _calendar_features(-months_back),
    )
    future_features = _calendar_features(np.arange(1, horizon + 1))
    return np.exp(coefs @ future_features.T) * avg_sale_value * is_available[:, -1:]


def month_links(
    months: np.ndarray, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Compute one partition's contribution to the normal equations of the price index.

    Each input row is one product, with arrays of its ``months``, monthly row counts (``rows``) and
    summed log prices (``logs``). In the output, ``weight`` measures how strongly shared products
    connect months ``i`` and ``j``. On the diagonal, ``excess`` is the total deviation of that
    month's log prices from their product means.
    """
    weights = np.zeros((len(months), len(months)))
    residual_sums = np.zeros(len(months))
    for batch in batches:
        product_idx = np.repeat(np.arange(len(batch)), batch["months"].map(len))
        month_idx = np.searchsorted(months, np.concatenate(batch["months"].to_numpy()))
        counts, log_sums = (
            np.concatenate(batch[name].to_numpy()) for name in ("rows", "logs")
        )
        product_counts = np.bincount(product_idx, counts)[product_idx]
        product_means = np.bincount(product_idx, log_sums)[product_idx] / product_counts
        residual_sums += np.bincount(
            month_idx, log_sums - counts * product_means, len(months)
        )
        scaled_counts = np.zeros((len(batch), len(months)))
        scaled_counts[product_idx, month_idx] = counts / np.sqrt(product_counts)
        weights += scaled_counts.T @ scaled_counts
    i, j = np.nonzero(weights)
    yield pd.DataFrame(
        {"i": i, "j": j, "weight": weights[i, j], "excess": residual_sums[i] * (i == j)}
    )


def _gap_lengths(has_sales: np.ndarray) -> np.ndarray:
    """Return, for each month, the length of the run of zero-sales months that contains it."""
    num_months = has_sales.shape[1]
    prev_sale = np.maximum.accumulate(
        np.where(has_sales, np.arange(num_months), -1), axis=1
    )
    next_sale = np.minimum.accumulate(
        np.where(has_sales, np.arange(num_months), num_months)[:, ::-1], axis=1
    )
    return np.maximum(next_sale[:, ::-1] - prev_sale - 1, 0)


def _calendar_features(months: np.ndarray) -> np.ndarray:
    years = months / 12
    fourier_terms = [
        fn(2 * np.pi * freq * years) for freq in (1, 2) for fn in (np.cos, np.sin)
    ]
    return np.column_stack([np.ones_like(years), years, *fourier_terms])


def _fit_log_linear(
    sales: np.ndarray, sample_weights: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Run penalised Fisher scoring with clipped residuals until every series converges."""
    penalty = np.diag(_PRIOR_STDDEV**-2)
    coefs = np.zeros((len(sales), features.shape[1]))
    coefs[:, 0] = np.log(
        np.maximum(sales.sum(axis=1) / (sample_weights > 0).sum(1).clip(1), 1e-9)
    )
    unconverged = np.arange(len(sales))
    for _ in range(_FIT_STEPS):
        # Cap the exponent: extrapolating the trend back to a mistyped year would overflow.
        mean = np.exp(np.minimum(coefs[unconverged] @ features.T, 100))
        dispersion = 1 + mean * _MONTH_NOISE**2
        limit = _OUTLIER_DEVIATIONS * np.sqrt(mean * dispersion) + 1
        weights = sample_weights[unconverged] / dispersion
        gradient = (
            weights * np.clip(sales[unconverged] - mean, -limit, limit)
        ) @ features
        fisher_info = (
            np.einsum("rm,mi,mj->rij", weights * mean, features, features) + penalty
        )
        step = np.linalg.solve(
            fisher_info, (gradient - coefs[unconverged] @ penalty)[..., None]
        )[..., 0]
        step_norm = np.abs(step).max(axis=1)
        coefs[unconverged] += step / (1 + step_norm[:, None])
        unconverged = unconverged[~(step_norm < _CONVERGENCE_TOLERANCE)]
        if not len(unconverged):
            return coefs
    raise RuntimeError(f"The forecast of {len(unconverged)} series did not settle")
