"""Keyed random draws.

A draw is a hash of (seed, tag, row key), so it does not depend on how the
rows are partitioned, ordered or retried: a lost task recomputes the same
values, and the same seed and input always give the same output.
Distributions are built from uniforms by closed forms (Box-Muller, inverse
CDF) or, for the gamma, by unrolled Marsaglia-Tsang trials.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO53 = float(1 << 53)


def _cols(keys: Sequence) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def uniform(seed: int, tag: str, keys: Sequence) -> Column:
    """Uniform in (0, 1), a function of (seed, tag, keys) only."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(tag), *_cols(keys))
    return (F.shiftrightunsigned(h, 11).cast("double") + 0.5) / _TWO53


def bucket_of(u: Column, buckets: int) -> Column:
    """Equal-width bucket of a uniform, 0 .. buckets-1, monotone in u."""
    return F.least(F.floor(u * buckets), F.lit(buckets - 1)).cast("int")


def normal(seed: int, tag: str, keys: Sequence, mean=0.0, std=1.0) -> Column:
    u1 = uniform(seed, tag + "#n1", keys)
    u2 = uniform(seed, tag + "#n2", keys)
    z = F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)
    return z * std + mean


def laplace(seed: int, tag: str, keys: Sequence, scale) -> Column:
    """Laplace(0, scale) by the inverse CDF."""
    v = uniform(seed, tag, keys) - 0.5
    s = scale if isinstance(scale, Column) else F.lit(float(scale))
    return -s * F.signum(v) * F.log(1.0 - 2.0 * F.abs(v))


def gamma(seed: int, tag: str, keys: Sequence, shape, scale, trials: int = 8) -> Column:
    """Gamma(shape, scale) for shape >= 1 by Marsaglia and Tsang (2000).

    Each trial uses its own keyed normal and uniform; the first accepted trial
    wins. With shape >= 1 a trial is accepted with probability above 0.95, so
    eight trials all fail with probability below 1e-10; then the mean is used.
    """
    a = shape if isinstance(shape, Column) else F.lit(float(shape))
    th = scale if isinstance(scale, Column) else F.lit(float(scale))
    d = a - 1.0 / 3.0
    c = 1.0 / F.sqrt(9.0 * d)
    picks = []
    for t in range(trials):
        z = normal(seed, f"{tag}#g{t}", keys)
        u = uniform(seed, f"{tag}#u{t}", keys)
        v = F.pow(1.0 + c * z, 3)
        ok = (v > 0) & (F.log(u) < 0.5 * z * z + d - d * v + d * F.log(F.greatest(v, F.lit(1e-300))))
        picks.append(F.when(ok, d * v))
    return F.coalesce(*picks, a) * th


def add_gamma(df, name: str, seed: int, tag: str, keys: Sequence, shape, scale, trials: int = 8):
    """df with a Gamma(shape, scale) column, built in stages.

    Shape and scale may be per-row Columns. Staging the trial terms through
    their own columns keeps each subexpression computed once (adjacent
    projections are not merged when that would repeat costly work), which
    keeps the generated code small."""
    a = shape if isinstance(shape, Column) else F.lit(float(shape))
    th = scale if isinstance(scale, Column) else F.lit(float(scale))
    tmp = f"_g_{name}"
    d = df.withColumns({f"{tmp}_a": a, f"{tmp}_th": th})
    d = d.withColumns({f"{tmp}_d": F.col(f"{tmp}_a") - 1.0 / 3.0})
    d = d.withColumns({f"{tmp}_c": 1.0 / F.sqrt(9.0 * F.col(f"{tmp}_d"))})
    zs = {f"{tmp}_z{t}": normal(seed, f"{tag}#g{t}", keys) for t in range(trials)}
    us = {f"{tmp}_u{t}": uniform(seed, f"{tag}#u{t}", keys) for t in range(trials)}
    d = d.withColumns({**zs, **us})
    dd, cc = F.col(f"{tmp}_d"), F.col(f"{tmp}_c")
    d = d.withColumns({f"{tmp}_v{t}": F.pow(1.0 + cc * F.col(f"{tmp}_z{t}"), 3) for t in range(trials)})
    picks = []
    for t in range(trials):
        z, u, v = F.col(f"{tmp}_z{t}"), F.col(f"{tmp}_u{t}"), F.col(f"{tmp}_v{t}")
        ok = (v > 0) & (F.log(u) < 0.5 * z * z + dd - dd * v + dd * F.log(F.greatest(v, F.lit(1e-300))))
        picks.append(F.when(ok, dd * v))
    d = d.withColumn(name, F.coalesce(*picks, F.col(f"{tmp}_a")) * F.col(f"{tmp}_th"))
    return d.drop(*[c for c in d.columns if c.startswith(tmp + "_")])


def choice(u: Column, options: Sequence[tuple[str, float]]) -> Column:
    """Pick a label by cumulative probability thresholds on a uniform."""
    out = None
    acc = 0.0
    for i, (value, p) in enumerate(options):
        acc += p
        if i == len(options) - 1:
            out = F.lit(value) if out is None else out.otherwise(F.lit(value))
        else:
            out = F.when(u < acc, F.lit(value)) if out is None else out.when(u < acc, F.lit(value))
    return out
