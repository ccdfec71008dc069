"""Student's t distribution as a built-in expression."""

from shelfgauge.functions.sql import literal

SIGNIFICANCE_LEVEL = literal(0.05)
MIN_P_VALUE = literal(1e-12)


def two_sided_p_value(t: str, dof: str) -> str:
    """P(|T| >= |t|) for Student's T with `dof` >= 1 degrees of freedom, whole or not.

    Substituting t = sqrt(dof) * sinh(u) makes the density proportional to cosh(u)^-dof, so the
    p-value is the ratio of two tail integrals of that function and no gamma function is needed.
    Unlike the incomplete beta function, this stays accurate with trillions of observations.
    """
    x = f"(abs({t}) / sqrt({dof}))"
    # This is asinh(x); the built-in loses digits near 0, where large samples put x.
    start = f"log1p({x} * (1 + {x} / (1 + hypot(1, {x}))))"
    return f"({_tail_integral(start, dof)} / {_tail_integral('0D', dof)})"


def _tail_integral(start: str, dof: str) -> str:
    """The integral of cosh(u)^-dof from `start` on, up to a factor that depends only on `dof`.

    Double-exponential quadrature (Takahasi and Mori, 1974) on 129 nodes gives about 12 digits.
    """
    decay = "exp(-node / 16D)"
    offset = f"exp(node / 16D - {decay})"
    density = (
        f"exp(-0.5D * {dof} * log1p(pow(sinh({start} + {offset} / sqrt({dof})), 2)))"
    )
    term = f"{density} * {offset} * (1 + {decay})"
    return f"aggregate(sequence(-64, 64), 0D, (area, node) -> area + {term})"
