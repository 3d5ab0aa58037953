"""Tail probabilities as column expressions.

Spark ships Apache Commons Math; ``reflect`` calls its special functions
inside the JVM. Apply these only to aggregated rows: a reflective call per
input row would be slow.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_GAMMA = "org.apache.commons.math3.special.Gamma"
_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"


def _d(c: Column) -> Column:
    return c.cast("double")


def chi2_upper_tail(stat: Column, dof: Column) -> Column:
    """P(X >= stat) for a chi-square variable with ``dof`` degrees; 1 when dof is 0."""
    q = F.reflect(F.lit(_GAMMA), F.lit("regularizedGammaQ"), _d(dof) / F.lit(2.0), _d(stat) / F.lit(2.0))
    return F.when(dof == 0, F.lit(1.0)).when(stat.isNull(), F.lit(None)).otherwise(q.cast("double"))


def t_two_sided_from_r(r: Column, n: Column) -> Column:
    """Two-sided p of Pearson's r with n pairs (Student's t, n - 2 degrees)."""
    rr = F.least(F.greatest(_d(r), F.lit(-1.0)), F.lit(1.0))
    beta = F.reflect(F.lit(_BETA), F.lit("regularizedBeta"), F.lit(1.0) - rr * rr, (_d(n) - F.lit(2.0)) / F.lit(2.0), F.lit(0.5))
    return (
        F.when(r.isNull() | (n < 3), F.lit(None).cast("double"))
        .when(F.abs(rr) >= 1.0, F.lit(0.0))
        .otherwise(beta.cast("double"))
    )


def f_upper_tail(rest: Column, k: Column, d: Column) -> Column:
    """Upper tail of the F test of a fit with ``k`` and ``d`` degrees of freedom that
    leaves the share ``rest`` of the squared deviations unexplained."""
    beta = F.reflect(F.lit(_BETA), F.lit("regularizedBeta"), _d(rest), _d(d) / F.lit(2.0), _d(k) / F.lit(2.0))
    return F.when(rest.isNull(), F.lit(None).cast("double")).when(rest == 0, F.lit(0.0)).when(rest == 1, F.lit(1.0)).otherwise(beta.cast("double"))


def normal_two_sided(z: Column) -> Column:
    """Two-sided p of the size of a deviation, in standard deviations; at most 1.

    A continuity correction can turn a tiny deviation negative, which is no
    evidence at all: p is then 1.
    """
    erfc = F.reflect(F.lit(_ERF), F.lit("erfc"), _d(z) / F.lit(math.sqrt(2.0)))
    return F.when(z.isNull(), F.lit(None).cast("double")).otherwise(F.least(erfc.cast("double"), F.lit(1.0)))


def normal_one_sided(z: Column, upper: bool) -> Column:
    """One-sided normal p: P(Z >= z) when ``upper``, else P(Z <= z)."""
    arg = (-_d(z) if upper else _d(z)) / F.lit(math.sqrt(2.0))
    erfc = F.reflect(F.lit(_ERF), F.lit("erfc"), -arg)
    return F.when(z.isNull(), F.lit(None).cast("double")).otherwise(erfc.cast("double") / F.lit(2.0))
