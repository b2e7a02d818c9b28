"""Small NumPy solvers giving exact answers to check the Spark jobs on test-sized data."""

from __future__ import annotations

import numpy as np


def elastic_net(x: np.ndarray, y: np.ndarray, lam: float, alpha: float, iters: int = 20000,
                tol: float = 1e-13) -> tuple[float, np.ndarray]:
    """Exact minimiser of Spark's standardised elastic-net objective, by coordinate descent.

    (1/2n) sum((y - b - w.x)/sy)^2 + (lam/sy) (alpha sum|w_j s_j/sy| + (1-alpha)/2 sum (w_j s_j/sy)^2),
    with population standard deviations s_j and sy; a constant feature gets w_j = 0.
    """
    n, d = x.shape
    mu, sd = x.mean(0), x.std(0)
    my, sy = y.mean(), y.std()
    keep = sd > 0
    xs = np.zeros_like(x)
    xs[:, keep] = (x[:, keep] - mu[keep]) / sd[keep]
    ys = (y - my) / sy
    beta = np.zeros(d)
    r = ys.copy()
    pen = lam / sy
    for _ in range(iters):
        biggest = 0.0
        for j in np.flatnonzero(keep):
            rho = xs[:, j] @ r / n + beta[j]
            new = np.sign(rho) * max(abs(rho) - pen * alpha, 0.0) / (1.0 + pen * (1 - alpha))
            if new != beta[j]:
                r -= xs[:, j] * (new - beta[j])
                biggest = max(biggest, abs(new - beta[j]))
                beta[j] = new
        if biggest < tol:
            break
    w = np.zeros(d)
    w[keep] = beta[keep] * sy / sd[keep]
    b = my - w @ mu
    return b, w
