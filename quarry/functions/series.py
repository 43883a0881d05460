"""Per-series kernels used inside grouped pandas UDFs: each works on one short series (a product's
monthly history) at a time, so Spark runs many series in parallel and no series leaves its task.

Models are fitted by conditional least squares, which is what can be done without a likelihood
optimiser; results will differ from maximum-likelihood fits.
"""

from __future__ import annotations

import math

import numpy as np

# MacKinnon (2010) response-surface coefficients for the Dickey-Fuller test with a constant:
# critical value = b0 + b1 / n + b2 / n^2 + b3 / n^3, for the 1%, 5% and 10% levels.
ADF_CRIT_CONSTANT = {
    "1%": (-3.43035, -6.5393, -16.786, -79.433),
    "5%": (-2.86154, -2.8903, -4.234, -40.040),
    "10%": (-2.56677, -1.5384, -2.809, 0.0),
}


def _ols(X: np.ndarray, y: np.ndarray):
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    ssr = float(resid @ resid)
    n, k = X.shape
    return beta, resid, ssr, n, k


def _aic(ssr: float, n: int, k: int) -> float:
    if ssr <= 0 or n <= 0:
        return -math.inf
    llf = -n / 2.0 * (math.log(2 * math.pi) + math.log(ssr / n) + 1)
    return -2 * llf + 2 * k


def _adf_design(y: np.ndarray, lag: int, start: int):
    dy = np.diff(y)
    rows = range(start, len(dy))
    X = np.array([[1.0, y[t]] + [dy[t - j] for j in range(1, lag + 1)] for t in rows])
    return X, dy[start:]


def adf_test(y: np.ndarray, maxlag: int = 20) -> dict:
    """Augmented Dickey-Fuller with a constant; the lag is chosen by AIC over a common sample."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    maxlag = max(0, min(maxlag, n // 2 - 3))
    if n < 8:
        return {"n": n, "used_lag": None, "adf_stat": None, "crit_1pct": None, "crit_5pct": None,
                "crit_10pct": None, "stationary": None}
    best = None
    for lag in range(maxlag + 1):
        X, target = _adf_design(y, lag, maxlag)
        _, _, ssr, nobs, k = _ols(X, target)
        aic = _aic(ssr, nobs, k)
        if best is None or aic < best[0] - 1e-12:
            best = (aic, lag)
    lag = best[1]
    X, target = _adf_design(y, lag, lag)
    beta, resid, ssr, nobs, k = _ols(X, target)
    sigma2 = ssr / max(nobs - k, 1)
    cov = sigma2 * np.linalg.pinv(X.T @ X)
    se = math.sqrt(cov[1, 1]) if cov[1, 1] > 0 else float("nan")
    stat = beta[1] / se if se == se and se > 0 else float("nan")
    crit = {lvl: b[0] + b[1] / nobs + b[2] / nobs ** 2 + b[3] / nobs ** 3 for lvl, b in ADF_CRIT_CONSTANT.items()}
    return {"n": n, "used_lag": lag, "adf_stat": float(stat), "crit_1pct": crit["1%"], "crit_5pct": crit["5%"],
            "crit_10pct": crit["10%"], "stationary": bool(stat < crit["1%"]) if stat == stat else None}


def diff_poly(d: int, D: int, s: int) -> np.ndarray:
    """Coefficients of (1 - B)^d (1 - B^s)^D, lowest power first."""
    poly = np.array([1.0])
    for _ in range(d):
        poly = np.convolve(poly, [1.0, -1.0])
    seas = np.zeros(s + 1)
    seas[0], seas[s] = 1.0, -1.0
    for _ in range(D):
        poly = np.convolve(poly, seas)
    return poly


def apply_diff(y: np.ndarray, poly: np.ndarray) -> np.ndarray:
    k = len(poly) - 1
    return np.array([sum(poly[j] * y[t - j] for j in range(k + 1)) for t in range(k, len(y))])


def fit_sarima_cls(y: np.ndarray, p: int = 1, d: int = 1, D: int = 1, s: int = 12) -> dict | None:
    """AR(p) with a constant on the (1 - B)^d (1 - B^s)^D differenced series, by least squares."""
    y = np.asarray(y, dtype=float)
    poly = diff_poly(d, D, s)
    w = apply_diff(y, poly) if len(poly) > 1 else y.copy()
    if len(w) < p + 3:
        return None
    X = np.array([[1.0] + [w[t - i] for i in range(1, p + 1)] for t in range(p, len(w))])
    target = w[p:]
    beta, resid, ssr, nobs, k = _ols(X, target)
    sigma2 = ssr / max(nobs - k, 1)
    return {"c": float(beta[0]), "phi": beta[1:].astype(float), "sigma2": float(sigma2), "poly": poly,
            "w": w, "y": y, "aic": _aic(ssr, nobs, k + 1), "p": p}


def forecast_sarima(model: dict, steps: int, z: float = 1.959963984540054):
    """Point forecasts and (lower, upper) bounds for ``steps`` months ahead."""
    p, phi, c, poly = model["p"], model["phi"], model["c"], model["poly"]
    w = list(model["w"])
    y = list(model["y"])
    k = len(poly) - 1
    out = []
    for _ in range(steps):
        w_next = c + sum(phi[i] * w[-1 - i] for i in range(p))
        w.append(w_next)
        y_next = w_next - sum(poly[j] * y[-j] for j in range(1, k + 1))
        y.append(y_next)
        out.append(y_next)
    # psi weights of the integrated model: 1 / ((1 - sum phi_i B^i) * diff poly)
    ar = np.convolve(np.concatenate([[1.0], -phi]), poly)
    psi = np.zeros(steps)
    psi[0] = 1.0
    for j in range(1, steps):
        psi[j] = -sum(ar[i] * psi[j - i] for i in range(1, min(j, len(ar) - 1) + 1))
    sd = np.sqrt(model["sigma2"] * np.cumsum(psi ** 2))
    pts = np.array(out)
    return pts, pts - z * sd, pts + z * sd
