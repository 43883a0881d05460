"""Linear regression with tests, collinearity and stepwise selection, from one pass over the rows.

Spark aggregates the means and covariances of all columns; every model after that is solved from this small matrix.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.stats import t_two_sided_p


@dataclass
class Fit:
    """A least-squares model; the lists follow ``terms``, and the intercept comes first in all but ``vif``."""

    terms: list[str]
    coefficient: list[float]
    std_error: list[float]
    t: list[float]
    p: list[float]
    vif: list[float]
    adjusted_r2: float


class Moments:
    """Count, means and covariances of the columns ``xs`` and ``y`` over the rows without null or NaN."""

    def __init__(self, df: DataFrame, xs: Sequence[str], y: str):
        cols = [*xs, y]
        data = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).na.drop()
        pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
        row = data.agg(F.count("*"), *[F.avg(c) for c in cols], *[F.min(c) == F.max(c) for c in cols], *[F.covar_pop(cols[i], cols[j]) for i, j in pairs]).first()
        k = len(cols)
        self.n, self.at = row[0], {c: i for i, c in enumerate(cols)}
        self.mean = np.array([v or 0.0 for v in row[1:k + 1]])
        self.constant = {c for c, same in zip(cols, row[k + 1:2 * k + 1]) if same or same is None}
        self.cov = np.zeros((k, k))
        for (i, j), v in zip(pairs, row[2 * k + 1:]):
            self.cov[i, j] = self.cov[j, i] = v or 0.0

    def _explained(self, y: int, xs: list[int]) -> float:
        """R squared of a column on others."""
        if not xs or self.cov[y, y] <= 0:
            return 0.0
        sd = np.sqrt(np.diag(self.cov)[[*xs, y]])
        corr = self.cov[np.ix_([*xs, y], [*xs, y])] / np.outer(sd, sd)
        return float(min(1.0, corr[-1, :-1] @ np.linalg.lstsq(corr[:-1, :-1], corr[:-1, -1], rcond=1e-12)[0]))

    def vif(self, terms: Sequence[str]) -> list[float]:
        """Variance inflation factor of each term among the others; infinite where these determine it."""
        at = [self.at[c] for c in terms]
        left = [1 - self._explained(i, [j for j in at if j != i]) for i in at]
        return [1 / v if v > 1e-12 else math.inf for v in left]

    def fit(self, terms: Sequence[str]) -> Fit:
        at, y = [self.at[c] for c in terms], len(self.mean) - 1
        free = self.n - len(at) - 1
        # Solved for standardised columns, so that their units do not cost digits.
        sd = np.sqrt(np.diag(self.cov)[at])
        inverse = np.linalg.pinv(self.cov[np.ix_(at, at)] / np.outer(sd, sd), hermitian=True) / np.outer(sd, sd) if at else np.zeros((0, 0))
        beta = inverse @ self.cov[at, y]
        r2 = self._explained(y, at)
        noise = self.cov[y, y] * (1 - r2) * self.n / free if free > 0 else math.nan
        center = self.mean[at]
        coefficient = [float(self.mean[y] - beta @ center), *beta.tolist()]
        spread = [(1 + center @ inverse @ center) / self.n, *(np.diag(inverse) / self.n).tolist()]
        error = [math.sqrt(max(0.0, noise * s)) if free > 0 else math.nan for s in spread]
        t = [b / e if e else math.copysign(math.inf, b) for b, e in zip(coefficient, error)]
        p = [0.0 if math.isinf(v) else t_two_sided_p(v, free) if free > 0 else math.nan for v in t]
        return Fit(list(terms), coefficient, error, t, p, self.vif(terms), 1 - (1 - r2) * (self.n - 1) / free if free > 0 else -math.inf)


def _last_largest(values: Sequence[float]) -> int:
    return max(range(len(values)), key=lambda k: (values[k], k))


def drop_terms(moments: Moments, terms: Sequence[str], most_vif: float = 10.0, most_p: float = 0.05) -> Fit:
    """The model left after constant, then collinear, then insignificant terms are dropped, one at a time.

    The worst term goes first, of equal ones the later in the list.
    """
    terms = [c for c in terms if c not in moments.constant]
    while terms and max(vif := moments.vif(terms)) > most_vif:
        terms.pop(_last_largest(vif))
    while terms and max(p := moments.fit(terms).p[1:]) > most_p:
        terms.pop(_last_largest(p))
    return moments.fit(terms)


def stepwise_regression(df: DataFrame, xs: Sequence[str], y: str, criterion: str = "adj_r2", enter: float = 0.05, leave: float = 0.1) -> list[dict]:
    """The steps of a selection that adds and removes regressors: {action, term, adj_r2, features}.

    ``adj_r2`` takes the step that raises adjusted R squared most, until none does. ``p_value`` adds the term with the
    smallest p below ``enter`` and removes any whose p has risen above ``leave``. ``vif`` starts with all terms and
    removes the most collinear one while its factor exceeds 10.
    """
    moments = Moments(df, xs, y)
    usable = [c for c in xs if c not in moments.constant]
    chosen = list(usable) if criterion == "vif" else []
    steps: list[dict] = []

    def take(action: str, term: str) -> None:
        (chosen.append if action == "add" else chosen.remove)(term)
        steps.append({"action": action, "term": term, "adj_r2": moments.fit(chosen).adjusted_r2, "features": list(chosen)})

    while True:
        now = moments.fit(chosen)
        rest = [c for c in usable if c not in chosen]
        if criterion == "adj_r2":
            options = [(moments.fit([*chosen, c]).adjusted_r2, "add", c) for c in rest] + [(moments.fit([d for d in chosen if d != c]).adjusted_r2, "remove", c) for c in chosen]
            best = max(options, default=None, key=lambda o: o[0])
            if best is None or best[0] <= now.adjusted_r2 + 1e-12:
                return steps
            take(*best[1:])
        elif criterion == "p_value":
            if chosen and max(now.p[1:]) > leave:
                take("remove", chosen[_last_largest(now.p[1:])])
                continue
            p, term = min(((moments.fit([*chosen, c]).p[-1], c) for c in rest), default=(1.0, ""))
            if not p < enter:
                return steps
            take("add", term)
        elif criterion == "vif":
            if not chosen or max(now.vif) <= 10:
                return steps
            take("remove", chosen[_last_largest(now.vif)])
        else:
            raise ValueError(criterion)
