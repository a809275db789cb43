"""Ordinary least squares from one distributed aggregation.

The cross-product (Gram) matrix of the centred design is summed by Spark in
one pass after the means; only that (p + 1) × (p + 1) matrix reaches the
driver, where the fit, the aliasing check and the inference run in NumPy.
Scoring uses the coefficients as literals, so it stays inside codegen.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabkit.operators.distributions import f_sf, t_ppf, t_two_sided


@dataclass
class LinearFit:
    terms: list[str]
    estimate: list[float | None]
    std_error: list[float | None]
    t_value: list[float | None]
    p_value: list[float | None]
    ci_low: list[float | None]
    ci_high: list[float | None]
    n: int
    r_squared: float | None
    adj_r_squared: float | None
    f_statistic: float | None
    extra: dict = field(default_factory=dict)

    def coefficients(self) -> dict[str, float | None]:
        return dict(zip(self.terms, self.estimate))

    def predict(self, features: list[str] | None = None) -> Column:
        """Fitted value as a Column expression (NULL when any needed input or coefficient is NULL)."""
        coef = self.coefficients()
        intercept = coef["(Intercept)"]
        if intercept is None or any(coef[t] is None for t in self.terms[1:]):
            return F.lit(None).cast("double")
        expr = F.lit(float(intercept))
        for term in self.terms[1:]:
            expr = expr + F.lit(float(coef[term])) * F.col(term).cast("double")
        return expr


def complete(cols: list[str]) -> Column:
    """True when every listed column is non-null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def fit_ols(df: DataFrame, target: str, features: list[str], level: float = 0.95, tol: float = 1e-7) -> LinearFit:
    """Least squares with an intercept on rows complete in ``target`` and ``features``.

    Columns that are (numerically) linear combinations of earlier ones are
    aliased and get NULL statistics, as a pivoted QR fit reports them.
    """
    cols = [target, *features]
    rows = df.where(complete(cols)).select(*[F.col(c).cast("double").alias(c) for c in cols])
    means_row = rows.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in cols]).collect()[0]
    n = int(means_row["n"])
    p = len(features)
    if n == 0:
        none = [None] * (p + 1)
        return LinearFit(["(Intercept)", *features], none, none, none, none, none, none, 0, None, None, None)
    means = np.array([means_row[c] for c in cols], dtype=float)
    centred = [F.col(c) - F.lit(float(m)) for c, m in zip(cols, means)]
    products = []
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            products.append(F.sum(centred[i] * centred[j]).alias(f"s{i}_{j}"))
    sums = rows.agg(*products).collect()[0]
    gram = np.zeros((len(cols), len(cols)))
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            gram[i, j] = gram[j, i] = sums[f"s{i}_{j}"] or 0.0
    syy = gram[0, 0]
    sxx = gram[1:, 1:]
    sxy = gram[1:, 0]

    # aliasing: sequentially keep columns whose residual after the kept ones is not negligible
    kept: list[int] = []
    for j in range(p):
        if sxx[j, j] <= 0:
            continue
        if kept:
            sub = sxx[np.ix_(kept, kept)]
            g = sxx[kept, j]
            resid = sxx[j, j] - g @ np.linalg.solve(sub, g)
        else:
            resid = sxx[j, j]
        if resid > tol * sxx[j, j]:
            kept.append(j)
    k = len(kept)
    df_resid = n - k - 1
    estimate: list[float | None] = [None] * (p + 1)
    se: list[float | None] = [None] * (p + 1)
    if k:
        sub = sxx[np.ix_(kept, kept)]
        inv = np.linalg.inv(sub)
        beta = inv @ sxy[kept]
        sse = max(syy - beta @ sxy[kept], 0.0)
    else:
        inv = np.zeros((0, 0))
        beta = np.zeros(0)
        sse = syy
    xbar = means[1:][kept]
    intercept = means[0] - (beta @ xbar if k else 0.0)
    estimate[0] = float(intercept)
    for idx, j in enumerate(kept):
        estimate[j + 1] = float(beta[idx])
    sigma2 = sse / df_resid if df_resid > 0 else None
    if sigma2 is not None:
        cov = sigma2 * inv
        var_intercept = sigma2 / n + (xbar @ cov @ xbar if k else 0.0)
        se[0] = float(np.sqrt(var_intercept))
        for idx, j in enumerate(kept):
            se[j + 1] = float(np.sqrt(cov[idx, idx]))
    tq = t_ppf(0.5 + level / 2, df_resid) if df_resid > 0 else None
    t_val, p_val, lo, hi = [], [], [], []
    for b, s in zip(estimate, se):
        if b is None or s is None or s == 0:
            t_val.append(None)
            p_val.append(None)
            lo.append(None)
            hi.append(None)
            continue
        t = b / s
        t_val.append(float(t))
        p_val.append(float(t_two_sided(t, df_resid)))
        lo.append(float(b - tq * s))
        hi.append(float(b + tq * s))
    r2 = 1.0 - sse / syy if syy > 0 else None
    adj = 1.0 - (1.0 - r2) * (n - 1) / df_resid if (r2 is not None and df_resid > 0) else None
    fstat = ((syy - sse) / k) / (sse / df_resid) if (k > 0 and df_resid > 0 and sse > 0) else None
    fit = LinearFit(["(Intercept)", *features], estimate, se, t_val, p_val, lo, hi, n, r2, adj, fstat)
    fit.extra = {"df_resid": df_resid, "rank": k, "f_p_value": f_sf(fstat, k, df_resid) if fstat else None}
    return fit


def fit_table(spark, fit: LinearFit) -> DataFrame:
    """One row per term with the estimate, inference and the fit statistics repeated."""
    def num(x):
        return None if x is None else float(x)

    rows = [
        (t, num(fit.estimate[i]), num(fit.std_error[i]), num(fit.t_value[i]), num(fit.p_value[i]), num(fit.ci_low[i]),
         num(fit.ci_high[i]), int(fit.n), num(fit.r_squared), num(fit.adj_r_squared), num(fit.f_statistic))
        for i, t in enumerate(fit.terms)
    ]
    schema = (
        "term string, estimate double, std_error double, t_value double, p_value double, ci_low double, "
        "ci_high double, n bigint, r_squared double, adj_r_squared double, f_statistic double"
    )
    return spark.createDataFrame(rows, schema)
