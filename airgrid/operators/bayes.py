"""Posterior of a Gaussian linear model with Normal priors and a half-Cauchy noise scale.

Model: ``y ~ Normal(X b, eps)``, ``b_j ~ Normal(0, prior_sd)``,
``eps ~ HalfCauchy(scale)``.  Given ``eps`` the posterior of ``b`` is Gaussian
and depends on the data only through ``n``, ``X'X``, ``X'y`` and ``y'y``, which
Spark aggregates.  The one remaining dimension, ``eps``, is integrated
numerically on a fine grid in ``log eps``, so the moments are exact up to
quadrature error; no sampler is needed.
"""

from __future__ import annotations

import math

import numpy as np


def gram_from_stats(n: int, mean: np.ndarray, com: np.ndarray):
    """Raw ``X'X`` (with an intercept column first), ``X'y`` and ``y'y`` from centred statistics.

    The last statistic column is the target.
    """
    sums = mean * n
    raw = com + n * np.outer(mean, mean)
    k = len(mean) - 1
    xtx = np.empty((k + 1, k + 1))
    xtx[0, 0] = n
    xtx[0, 1:] = xtx[1:, 0] = sums[:k]
    xtx[1:, 1:] = raw[:k, :k]
    xty = np.concatenate([[sums[k]], raw[:k, k]])
    return xtx, xty, float(raw[k, k])


def posterior(n: int, xtx: np.ndarray, xty: np.ndarray, yty: float, prior_sd: float = 100.0,
              noise_scale: float = 5.0, grid: int = 4001):
    """Posterior means and standard deviations of the coefficients and of ``eps``."""
    p = xtx.shape[0]
    prior_prec = np.eye(p) / prior_sd**2
    # Centre the grid on the least-squares noise level; the posterior of
    # log eps has a spread of about 1 / sqrt(2 n).
    beta_ls = np.linalg.lstsq(xtx + prior_prec * 1e-9, xty, rcond=None)[0]
    sse = max(yty - 2 * beta_ls @ xty + beta_ls @ xtx @ beta_ls, 1e-12)
    centre = 0.5 * math.log(sse / max(n, 1))
    spread = max(1.0 / math.sqrt(2.0 * max(n, 1)), 0.02)
    log_eps = np.linspace(centre - 12 * spread, centre + 12 * spread, grid)
    logpost = np.empty(grid)
    means = np.empty((grid, p))
    covs = np.empty((grid, p, p))
    for i, le in enumerate(log_eps):
        s2 = math.exp(2 * le)
        prec = xtx / s2 + prior_prec
        cov = np.linalg.inv(prec)
        mu = cov @ (xty / s2)
        sign, logdet = np.linalg.slogdet(prec)
        loglik = -n * le - yty / (2 * s2) + 0.5 * mu @ prec @ mu - 0.5 * logdet - p * math.log(prior_sd)
        eps = math.exp(le)
        logprior = math.log(2.0 / (math.pi * noise_scale)) - math.log1p((eps / noise_scale) ** 2)
        logpost[i] = loglik + logprior + le  # + le: density in log eps
        means[i], covs[i] = mu, cov
    w = np.exp(logpost - logpost.max())
    w /= w.sum()
    b_mean = w @ means
    second = np.einsum("i,ijk->jk", w, covs + np.einsum("ij,ik->ijk", means, means))
    b_sd = np.sqrt(np.maximum(np.diag(second) - b_mean**2, 0.0))
    eps = np.exp(log_eps)
    e_mean = float(w @ eps)
    e_sd = float(math.sqrt(max(w @ eps**2 - e_mean**2, 0.0)))
    return b_mean, b_sd, e_mean, e_sd
