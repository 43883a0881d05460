"""Seasonal ARIMA by exact maximum likelihood, for one short series inside a grouped pandas UDF.

The differenced series is a state-space model, and a Kalman filter turns it into independent one-step errors.
The likelihood of such errors is a sum of squares (each scaled by the spread the filter expects), so damped
least-squares steps on the errors find its maximum.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from quarry.functions.series import apply_diff, diff_poly


@dataclass
class Fit:
    """A fitted model: ``ar`` and ``ma`` are the multiplied-out lag coefficients from lag 1 on."""

    ar: np.ndarray
    ma: np.ndarray
    mean: float
    variance: float
    aic: float
    y: np.ndarray
    differencing: np.ndarray
    state: np.ndarray


def _stable(free: np.ndarray) -> np.ndarray:
    """Lag coefficients of a stationary process from any real numbers, by way of partial autocorrelations."""
    phi = np.zeros(0)
    for r in free / np.sqrt(1 + free ** 2):
        phi = np.append(phi - r * phi[::-1], r)
    return phi


def _lag_polynomials(free: np.ndarray, order: tuple, seasonal: tuple, s: int) -> tuple[np.ndarray, np.ndarray]:
    """Multiplied-out autoregressive and moving-average coefficients of the free parameters."""
    (p, _, q), (P, _, Q) = order, seasonal
    short_ar, long_ar, short_ma, long_ma = np.split(free, np.cumsum([p, P, q]))

    def product(short: np.ndarray, long: np.ndarray) -> np.ndarray:
        wide = np.zeros(s * len(long) + 1)
        wide[0] = 1
        wide[s::s] = -_stable(long)
        return np.convolve(np.append(1, -_stable(short)), wide)[1:]

    return -product(short_ar, long_ar), product(short_ma, long_ma)


def _filter(w: np.ndarray, ar: np.ndarray, ma: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One-step errors, their variances in units of the noise variance, and the state after the last value."""
    size = max(len(ar), len(ma) + 1)
    step = np.eye(size, k=1)
    step[:len(ar), 0] = ar
    noise = np.zeros(size)
    noise[:len(ma) + 1] = np.append(1, ma)
    noise = np.outer(noise, noise)
    # The stationary spread is the sum of T^k N T'^k; every turn doubles the number of terms.
    spread, power = noise, step
    for _ in range(40):
        more = power @ spread @ power.T
        spread, power = spread + more, power @ power
        if np.abs(more).max() <= 1e-12 * np.abs(spread).max():
            break
    state, errors, variances = np.zeros(size), np.empty(len(w)), np.empty(len(w))
    for t, value in enumerate(w):
        errors[t], variances[t] = value - state[0], spread[0, 0]
        gain = spread[:, 0] / spread[0, 0]
        state = step @ (state + gain * errors[t])
        spread = step @ (spread - np.outer(gain, spread[0])) @ step.T + noise
    return errors, variances, state


def fit(y: np.ndarray, order: tuple = (1, 1, 1), seasonal: tuple = (0, 1, 1), s: int = 12, steps: int = 50) -> Fit | None:
    """Fit orders (p, d, q) and (P, D, Q) with season length ``s``; None if the series is too short for them.

    A mean is estimated only without differencing. A series that differencing turns into zeros gets zero coefficients.
    """
    y = np.asarray(y, dtype=float)
    differencing = diff_poly(order[1], seasonal[1], s)
    k = order[0] + order[2] + seasonal[0] + seasonal[2]
    if len(y) < len(differencing) + k + 3:
        return None
    w = apply_diff(y, differencing)
    mean = float(w.mean()) if len(differencing) == 1 else 0.0
    w = w - mean
    scale = float(np.sqrt(np.mean(w ** 2)))

    def scaled_errors(free: np.ndarray) -> np.ndarray:
        errors, variances, _ = _filter(w / scale, *_lag_polynomials(free, order, seasonal, s))
        return errors / np.sqrt(variances) * np.exp(np.mean(np.log(variances)) / 2)

    free = np.full(k, 0.1)
    if scale <= 1e-9 * max(np.abs(y).max(), 1e-300):
        free, scale, steps = np.zeros(k), 1.0, 0
    best, damping = scaled_errors(free), 1e-2
    for _ in range(steps if k else 0):
        slope = np.column_stack([(scaled_errors(free + 1e-5 * unit) - best) / 1e-5 for unit in np.eye(k)])
        normal = slope.T @ slope
        before = best @ best
        while damping < 1e8:
            trial = free - np.linalg.solve(normal + damping * (np.diag(np.diag(normal)) + 1e-9 * np.eye(k)), slope.T @ best)
            # Beyond 30 a partial autocorrelation is within 0.001 of 1, where the likelihood is flat.
            trial = np.clip(trial, -30, 30)
            errors = scaled_errors(trial)
            if errors @ errors < before:
                free, best, damping = trial, errors, damping / 10
                break
            damping *= 10
        if before - best @ best <= 1e-9 * before:
            break
    ar, ma = _lag_polynomials(free, order, seasonal, s)
    errors, variances, state = _filter(w, ar, ma)
    variance = float(np.mean(errors ** 2 / variances))
    n = len(w)
    loss = n * np.log(2 * np.pi * variance) + np.log(variances).sum() + n if variance > 0 else -np.inf
    return Fit(ar, ma, mean, variance, float(loss + 2 * (k + 1 + (len(differencing) == 1))), y, differencing, state)


def forecast(model: Fit, steps: int, z: float = 1.959963984540054) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Point forecasts with lower and upper bounds for ``steps`` periods ahead."""
    state, y, lags = model.state, list(model.y), len(model.differencing) - 1
    for _ in range(steps):
        undone = sum(model.differencing[j] * y[-j] for j in range(1, lags + 1))
        y.append(model.mean + state[0] - undone)
        following = np.append(state[1:], 0)
        following[:len(model.ar)] += model.ar * state[0]
        state = following
    points = np.array(y[len(model.y):])
    # Weights of past noise in the undifferenced series: the moving average divided by all other polynomials.
    divisor = np.convolve(np.append(1, -model.ar), model.differencing)
    weights = np.append(np.append(1, model.ma), np.zeros(steps))[:steps]
    for j in range(1, steps):
        weights[j] -= sum(divisor[i] * weights[j - i] for i in range(1, min(j, len(divisor) - 1) + 1))
    spread = z * np.sqrt(model.variance * np.cumsum(weights ** 2))
    return points, points - spread, points + spread
