"""Distribution tails and report formatting as column expressions.

p-values call Apache Commons Math, which ships with Spark, through
``try_reflect``; the call runs on the executors inside the plan and yields NULL
instead of failing on a NULL argument.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def _d(c: Column) -> Column:
    return c.cast("double")


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b), the regularized incomplete beta function."""
    return F.try_reflect(F.lit(_BETA), F.lit("regularizedBeta"), _d(x), _d(a), _d(b)).cast("double")


def regularized_gamma_q(a: Column, x: Column) -> Column:
    """Q(a, x), the regularized upper incomplete gamma function."""
    return F.try_reflect(F.lit(_GAMMA), F.lit("regularizedGammaQ"), _d(a), _d(x)).cast("double")


def f_upper_tail(f: Column, df1: Column, df2: Column) -> Column:
    """P(F > f) for an F(df1, df2) variable."""
    x = _d(df2) / (_d(df2) + _d(df1) * f)
    return regularized_beta(x, _d(df2) / 2.0, _d(df1) / 2.0)


def chi_square_p_value(chi_square: Column, df: Column) -> Column:
    """P(X > chi_square) for a chi-square variable with ``df`` degrees of freedom."""
    return regularized_gamma_q(_d(df) / 2.0, chi_square / 2.0)


def t_two_sided_p_value(t: Column, df: Column) -> Column:
    """P(|T| > |t|) for Student's t with ``df`` degrees of freedom."""
    x = _d(df) / (_d(df) + t * t)
    return regularized_beta(x, _d(df) / 2.0, F.lit(0.5))


def percent_label(rate: Column) -> Column:
    """A rate as a whole percentage, halves to even: 0.125 -> ``12%``.

    ``bround`` does the half-even rounding; ``%.0f`` alone would round halves up.
    """
    return F.when(rate.isNotNull(), F.format_string("%.0f%%", F.bround(rate * 100.0, 0)))
