"""Log-gamma, digamma and trigamma for positive arguments, vectorised with numpy.

Each shifts the argument up by 6 with the recurrence and then applies the
asymptotic (Stirling / Bernoulli) series, accurate to about 1e-12 there.
They run inside Arrow-batched ``mapInPandas`` tasks, where one model-fitting
step evaluates them over a partition of the groups at once.
"""

from __future__ import annotations

import math

import numpy as np

_SHIFT = 6


def lgamma(z):
    z = np.asarray(z, dtype="float64")
    w = z + _SHIFT
    inv = 1.0 / w
    inv2 = inv * inv
    series = ((w - 0.5) * np.log(w) - w + 0.5 * math.log(2 * math.pi)
              + inv * (1 / 12 - inv2 * (1 / 360 - inv2 * (1 / 1260 - inv2 / 1680))))
    prod = np.zeros_like(z)
    for i in range(_SHIFT):
        prod = prod + np.log(z + i)
    return series - prod


def digamma(z):
    z = np.asarray(z, dtype="float64")
    w = z + _SHIFT
    inv = 1.0 / w
    inv2 = inv * inv
    series = np.log(w) - 0.5 * inv - inv2 * (1 / 12 - inv2 * (1 / 120 - inv2 * (1 / 252 - inv2 / 240)))
    shift = np.zeros_like(z)
    for i in range(_SHIFT):
        shift = shift + 1.0 / (z + i)
    return series - shift


def trigamma(z):
    z = np.asarray(z, dtype="float64")
    w = z + _SHIFT
    inv = 1.0 / w
    inv2 = inv * inv
    series = inv + 0.5 * inv2 + inv * inv2 * (1 / 6 - inv2 * (1 / 30 - inv2 * (1 / 42 - inv2 / 30)))
    shift = np.zeros_like(z)
    for i in range(_SHIFT):
        shift = shift + 1.0 / (z + i) ** 2
    return series + shift
