"""Tail probabilities for the test statistics that the jobs report."""

import math
from collections.abc import Iterator
from itertools import count

# P-values below this threshold are reported as 0, since further precision is not informative.
MIN_P_VALUE = 1e-9
# At or above this many degrees of freedom, the normal approximation to Student's t is more
# accurate than evaluating it through the gamma function.
NORMAL_APPROX_DF = 10**8


def normal_p_value(z: float) -> float:
    """Return the two-sided tail probability of the standard normal distribution."""
    return _clamp_p_value(math.erfc(abs(z) / math.sqrt(2)))


def student_p_value(t: float, degrees: int) -> float:
    """Return the two-sided tail probability of Student's t distribution."""
    if degrees >= NORMAL_APPROX_DF or t * t in (0, math.inf):
        return normal_p_value(t)
    denom = degrees + t * t
    return _clamp_p_value(
        _incomplete_beta(degrees / 2, 0.5, degrees / denom, t * t / denom)
    )


def chi_square_p_value(statistic: float, degrees: int) -> float:
    """Return the upper tail probability of the chi-square distribution."""
    if statistic <= 0:
        return 1.0
    x = statistic / 2
    exponents = (degrees / 2 - step for step in range(1, degrees // 2 + 1))
    tail = math.fsum(
        math.exp(k * math.log(x) - x - math.lgamma(k + 1)) for k in exponents
    )
    return _clamp_p_value(tail + (math.erfc(math.sqrt(x)) if degrees % 2 else 0.0))


def coin_tail(heads: int, tosses: int) -> float:
    """Return the binomial upper tail P(X >= `heads`) for `tosses` trials with p = 0.5."""
    return sum(math.comb(tosses, k) for k in range(heads, tosses + 1)) / 2**tosses


def _clamp_p_value(probability: float) -> float:
    return 0.0 if probability < MIN_P_VALUE else min(probability, 1.0)


def _incomplete_beta(a: float, b: float, x: float, one_minus_x: float) -> float:
    """Evaluate the regularised incomplete beta function at `x`."""
    if x > (a + 1) / (a + b + 2) and one_minus_x < (b + 1) / (a + b + 2):
        return 1 - _incomplete_beta(b, a, one_minus_x, x)
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    prefactor = math.exp(a * math.log(x) + b * math.log(one_minus_x) - log_beta) / a

    def generate_numerators() -> Iterator[float]:
        for m in count():
            yield -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
            yield (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))

    # Lentz's method for the continued fraction 1 + d1 / (1 + d2 / (1 + ...)).
    convergent = 1.0
    numerator_ratio = 1.0
    denominator_ratio = 0.0
    for numerator in generate_numerators():
        numerator_ratio = (1 + numerator / numerator_ratio) or 1e-300
        denominator_ratio = 1 / ((1 + numerator * denominator_ratio) or 1e-300)
        convergent *= numerator_ratio * denominator_ratio
        if not abs(numerator_ratio * denominator_ratio - 1) > 1e-15:
            break
    return prefactor / convergent
