"""Probability distributions for test statistics.

These run on already aggregated numbers (a statistic and its degrees of
freedom), never on data rows, so plain Python and NumPy suffice.  They are
written from the standard definitions: the regularised incomplete beta and
gamma functions (continued fractions and series), the normal quantile by
rational approximation polished with Newton steps, and the studentized range
distribution by numerical integration.
"""

from __future__ import annotations

import math

import numpy as np

_EPS = 1e-15
_TINY = 1e-300


def norm_cdf(x: float) -> float:
    """Standard normal distribution function."""
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def norm_sf(x: float) -> float:
    """Standard normal upper tail."""
    return 0.5 * math.erfc(x / math.sqrt(2.0))


def norm_pdf(x: float) -> float:
    """Standard normal density."""
    return math.exp(-0.5 * x * x) / math.sqrt(2.0 * math.pi)


def norm_ppf(p: float) -> float:
    """Standard normal quantile."""
    if p <= 0.0:
        return -math.inf
    if p >= 1.0:
        return math.inf
    # Coefficients of a published rational approximation of the normal quantile.
    a = [-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02,
         1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00]
    b = [-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02,
         6.680131188771972e01, -1.328068155288572e01]
    c = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00,
         -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00]
    d = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00, 3.754408661907416e00]
    lo = 0.02425
    if p < lo:
        q = math.sqrt(-2 * math.log(p))
        x = (((((c[0] * q + c[1]) * q + c[2]) * q + c[3]) * q + c[4]) * q + c[5]) / (
            (((d[0] * q + d[1]) * q + d[2]) * q + d[3]) * q + 1)
    elif p <= 1 - lo:
        q = p - 0.5
        r = q * q
        x = (((((a[0] * r + a[1]) * r + a[2]) * r + a[3]) * r + a[4]) * r + a[5]) * q / (
            ((((b[0] * r + b[1]) * r + b[2]) * r + b[3]) * r + b[4]) * r + 1)
    else:
        q = math.sqrt(-2 * math.log(1 - p))
        x = -(((((c[0] * q + c[1]) * q + c[2]) * q + c[3]) * q + c[4]) * q + c[5]) / (
            (((d[0] * q + d[1]) * q + d[2]) * q + d[3]) * q + 1)
    for _ in range(2):
        # Newton steps on the exact CDF
        err = (norm_cdf(x) - p) if p < 0.5 else -(norm_sf(x) - (1 - p))
        x -= err / max(norm_pdf(x), _TINY)
    return x


def norm_ppf_array(p: np.ndarray) -> np.ndarray:
    """Standard normal quantiles of an array (the same rational approximation, vectorised)."""
    p = np.asarray(p, dtype=float)
    a = [-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02,
         1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00]
    b = [-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02,
         6.680131188771972e01, -1.328068155288572e01]
    c = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00,
         -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00]
    d = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00, 3.754408661907416e00]
    lo = 0.02425
    out = np.full(p.shape, np.nan)
    with np.errstate(divide="ignore", invalid="ignore"):
        low = (p > 0) & (p < lo)
        q = np.sqrt(-2 * np.log(p[low]))
        out[low] = (((((c[0] * q + c[1]) * q + c[2]) * q + c[3]) * q + c[4]) * q + c[5]) / (
            (((d[0] * q + d[1]) * q + d[2]) * q + d[3]) * q + 1)
        mid = (p >= lo) & (p <= 1 - lo)
        q = p[mid] - 0.5
        r = q * q
        out[mid] = (((((a[0] * r + a[1]) * r + a[2]) * r + a[3]) * r + a[4]) * r + a[5]) * q / (
            ((((b[0] * r + b[1]) * r + b[2]) * r + b[3]) * r + b[4]) * r + 1)
        high = (p > 1 - lo) & (p < 1)
        q = np.sqrt(-2 * np.log1p(-p[high]))
        out[high] = -(((((c[0] * q + c[1]) * q + c[2]) * q + c[3]) * q + c[4]) * q + c[5]) / (
            (((d[0] * q + d[1]) * q + d[2]) * q + d[3]) * q + 1)
    out[p == 0] = -np.inf
    out[p == 1] = np.inf
    return out


def _betacf(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def beta_ppf(p: float, a: float, b: float) -> float:
    """Quantile of the Beta(a, b) distribution by bisection on the CDF."""
    lo, hi = 0.0, 1.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if betainc(a, b, mid) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-16:
            break
    return 0.5 * (lo + hi)


def t_sf(t: float, df: float) -> float:
    """Upper tail of Student's t."""
    x = df / (df + t * t)
    tail = 0.5 * betainc(df / 2.0, 0.5, x)
    return tail if t > 0 else 1.0 - tail


def t_two_sided(t: float, df: float) -> float:
    """Two-sided p-value of Student's t."""
    return min(1.0, betainc(df / 2.0, 0.5, df / (df + t * t)))


def t_ppf(p: float, df: float) -> float:
    """Quantile of Student's t by bisection."""
    if p == 0.5:
        return 0.0
    lo, hi = -1.0, 1.0
    while 1.0 - t_sf(lo, df) > p:
        lo *= 2
    while 1.0 - t_sf(hi, df) < p:
        hi *= 2
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if 1.0 - t_sf(mid, df) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-13 * max(1.0, abs(mid)):
            break
    return 0.5 * (lo + hi)


def f_sf(f: float, d1: float, d2: float) -> float:
    """Upper tail of the F distribution."""
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def gammaincc(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x)."""
    if x <= 0:
        return 1.0
    ln_front = a * math.log(x) - x - math.lgamma(a)
    if x < a + 1.0:
        term, total, n = 1.0 / a, 1.0 / a, a
        for _ in range(100000):
            n += 1.0
            term *= x / n
            total += term
            if abs(term) < abs(total) * _EPS:
                break
        return max(0.0, 1.0 - total * math.exp(ln_front))
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, 100000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = d if abs(d) > _TINY else _TINY
        c = b + an / c
        c = c if abs(c) > _TINY else _TINY
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return math.exp(ln_front) * h


def chi2_sf(x: float, df: float) -> float:
    """Upper tail of the chi-square distribution."""
    return gammaincc(df / 2.0, x / 2.0)


def binom_cdf(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p)."""
    if k < 0:
        return 0.0
    if k >= n:
        return 1.0
    return betainc(n - k, k + 1, 1.0 - p)


def _binom_logpmf(k: int, n: int, p: float) -> float:
    if p in (0.0, 1.0):
        return 0.0 if (k == 0 and p == 0.0) or (k == n and p == 1.0) else -math.inf
    return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p)


def binom_test_two_sided(x: int, n: int, p: float = 0.5) -> float:
    """Exact two-sided binomial test: total probability of outcomes no more likely than ``x``.

    Each side of the mode is monotone, so the outcomes on the far side are
    found by binary search instead of enumerating all n + 1 outcomes.
    """
    if n == 0:
        return 1.0
    rel = 1 + 1e-7
    log_d = _binom_logpmf(x, n, p) + math.log(rel)
    m = n * p
    if x == m:
        return 1.0
    if x < m:
        lo, hi = math.ceil(m), n  # find the first k >= ceil(m) with pmf(k) <= d
        if _binom_logpmf(hi, n, p) > log_d:
            first = n + 1
        else:
            while lo < hi:
                mid = (lo + hi) // 2
                if _binom_logpmf(mid, n, p) <= log_d:
                    hi = mid
                else:
                    lo = mid + 1
            first = lo
        upper = 1.0 - binom_cdf(first - 1, n, p) if first <= n else 0.0
        return min(1.0, binom_cdf(x, n, p) + upper)
    lo, hi = 0, math.floor(m)  # find the last k <= floor(m) with pmf(k) <= d
    if _binom_logpmf(0, n, p) > log_d:
        last = -1
    else:
        while lo < hi:
            mid = (lo + hi + 1) // 2
            if _binom_logpmf(mid, n, p) <= log_d:
                lo = mid
            else:
                hi = mid - 1
        last = lo
    lower = binom_cdf(last, n, p) if last >= 0 else 0.0
    return min(1.0, lower + 1.0 - binom_cdf(x - 1, n, p))


def clopper_pearson(x: int, n: int, level: float = 0.95) -> tuple[float, float]:
    """Exact binomial confidence interval from beta quantiles."""
    alpha = 1.0 - level
    low = 0.0 if x == 0 else beta_ppf(alpha / 2, x, n - x + 1)
    high = 1.0 if x == n else beta_ppf(1 - alpha / 2, x + 1, n - x)
    return low, high


# ---------------------------------------------------------------- studentized range

_GL_Z, _GL_W = np.polynomial.legendre.leggauss(96)


def _phi_vec(x: np.ndarray) -> np.ndarray:
    """Standard normal CDF for arrays (Chebyshev-fitted erfc, relative error below 1.2e-7)."""
    z = np.abs(x) / math.sqrt(2.0)
    t = 1.0 / (1.0 + 0.5 * z)
    poly = -z * z - 1.26551223 + t * (1.00002368 + t * (0.37409196 + t * (0.09678418 + t * (
        -0.18628806 + t * (0.27886807 + t * (-1.13520398 + t * (1.48851587 + t * (-0.82215223 + t * 0.17087277))))))))
    erfc = t * np.exp(poly)
    return np.where(x >= 0, 1.0 - 0.5 * erfc, 0.5 * erfc)


_Z = np.linspace(-9.0, 9.0, 901)
_DZ = _Z[1] - _Z[0]
_PHI = np.exp(-0.5 * _Z * _Z) / math.sqrt(2 * math.pi)
_CDF = _phi_vec(_Z)


def _range_cdf_inf(w: np.ndarray, k: int) -> np.ndarray:
    """P(range of k standard normals <= w), for an array of w."""
    w = np.atleast_1d(np.asarray(w, dtype=float))
    shifted = _phi_vec(_Z[None, :] - w[:, None])
    inner = np.clip(_CDF[None, :] - shifted, 0.0, 1.0) ** (k - 1)
    vals = _PHI[None, :] * inner
    out = k * (vals.sum(axis=1) - 0.5 * (vals[:, 0] + vals[:, -1])) * _DZ
    return np.where(w > 0, np.clip(out, 0.0, 1.0), 0.0)


def ptukey(q: float, k: int, df: float) -> float:
    """P(Q <= q) for the studentized range of ``k`` means with ``df`` error degrees of freedom."""
    if q <= 0:
        return 0.0
    if df > 50000 or math.isinf(df):
        return float(_range_cdf_inf(np.array([q]), k)[0])
    # integrate over s = sqrt(chi2_df / df), whose log has spread about 1/sqrt(2 df)
    sd = 1.0 / math.sqrt(2.0 * df)
    lo = max(1e-8, math.exp(-12 * sd) if df > 10 else 1e-4)
    hi = math.exp(12 * sd) if df > 10 else 8.0
    u = 0.5 * (_GL_Z + 1.0) * (math.log(hi) - math.log(lo)) + math.log(lo)
    s = np.exp(u)
    jac = 0.5 * (math.log(hi) - math.log(lo)) * s
    log_f = (
        (df / 2.0) * math.log(df)
        - math.lgamma(df / 2.0)
        - (df / 2.0 - 1.0) * math.log(2.0)
        + (df - 1.0) * np.log(s)
        - df * s * s / 2.0
    )
    dens = np.exp(log_f)
    inner = _range_cdf_inf(q * s, k)
    return float(min(1.0, max(0.0, np.sum(_GL_W * dens * inner * jac))))


def tukey_sf(q: float, k: int, df: float) -> float:
    """Upper tail of the studentized range distribution."""
    return max(0.0, 1.0 - ptukey(q, k, df))


def qtukey(p: float, k: int, df: float) -> float:
    """Quantile of the studentized range distribution by bisection."""
    lo, hi = 0.0, 10.0
    while ptukey(hi, k, df) < p:
        hi *= 2
    for _ in range(60):
        mid = 0.5 * (lo + hi)
        if ptukey(mid, k, df) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-9:
            break
    return 0.5 * (lo + hi)
