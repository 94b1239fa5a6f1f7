"""Chart scales: numbers carried from a domain to a range, and back.

A scale is a small value on the driver; applying it gives one column
expression, so a rescaled report stays a plain projection.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("linear", "log", "root")


def _carry(x: Column, knots: Sequence[Column], targets: Sequence[Column]) -> Column:
    """``x`` moved from rising ``knots`` to ``targets``, evenly between neighbours and beyond the ends."""
    out = None
    for i in range(len(knots) - 1, 0, -1):
        a, b, p, q = knots[i - 1], knots[i], targets[i - 1], targets[i]
        # A piece without width goes to the middle of its target.
        place = F.coalesce(F.try_divide(x - a, b - a), F.lit(0.5))
        piece = p + place * (q - p)
        out = piece if out is None else F.when(x < b, piece).otherwise(out)
    return F.when(x.isNotNull(), out)


@dataclass(frozen=True)
class Scale:
    """Maps ``domain`` to ``range``, point by point and evenly in between.

    ``kind`` bends the domain first: ``log`` takes logarithms to ``base``,
    ``root`` takes roots of degree ``power``. More than two points make a
    piecewise scale. Values outside the domain are not clamped. On a log scale
    a value of the other sign than the domain, or zero, gives NULL.
    """

    domain: tuple[float, ...]
    range: tuple[float, ...] = (0.0, 1.0)
    kind: str = "linear"
    base: float = 10.0
    power: float = 2.0

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"kind must be one of {KINDS}")
        if len(self.domain) < 2 or len(self.domain) != len(self.range):
            raise ValueError("domain and range need the same number of points, two at least")
        if list(self.domain) != sorted(self.domain):
            raise ValueError("the domain must rise")
        if self.kind == "log" and self.domain[0] <= 0 <= self.domain[-1]:
            raise ValueError("the domain of a log scale must not reach zero")

    @property
    def _sign(self) -> int:
        return -1 if self.domain[0] < 0 else 1

    def _bend(self, x: Column) -> Column:
        if self.kind == "log":
            return F.log(float(self.base), x * self._sign) * self._sign
        if self.kind == "root":
            return F.signum(x) * F.pow(F.abs(x), F.lit(1 / self.power))
        return x

    def _unbend(self, x: Column) -> Column:
        if self.kind == "log":
            return F.pow(F.lit(self.base), x * self._sign) * self._sign
        if self.kind == "root":
            return F.signum(x) * F.pow(F.abs(x), F.lit(self.power))
        return x

    def _points(self) -> tuple[list[Column], list[Column]]:
        return [self._bend(F.lit(float(d))) for d in self.domain], [F.lit(float(r)) for r in self.range]

    def apply(self, x: Column) -> Column:
        """Where ``x`` lies in the range."""
        bent, targets = self._points()
        return _carry(self._bend(x.cast("double")), bent, targets)

    def invert(self, y: Column) -> Column:
        """The value whose place in the range is ``y``; the range must rise or fall throughout."""
        bent, targets = self._points()
        if self.range[0] > self.range[-1]:
            bent, targets = bent[::-1], targets[::-1]
        return self._unbend(_carry(y.cast("double"), targets, bent))

    def rounded(self) -> Scale:
        """The scale with the ends of its domain moved outwards to round values.

        These are powers of the base on a log scale, otherwise multiples of a
        tenth of the power of ten nearest to the width of the domain.
        """
        low, high = self.domain[0], self.domain[-1]
        if self.kind == "log":
            ends = sorted(abs(end) for end in (low, high))
            # A hair of tolerance keeps exact powers where they are.
            low = self.base ** math.floor(math.log(ends[0], self.base) + 1e-12)
            high = self.base ** math.ceil(math.log(ends[1], self.base) - 1e-12)
            low, high = sorted((low * self._sign, high * self._sign))
        elif high > low:
            exponent = round(math.log10(high - low)) - 1
            # Whole powers of ten, so that the ends come out as short decimals.
            steps = (lambda v: v / 10**exponent, lambda n: n * 10**exponent)
            if exponent < 0:
                steps = (lambda v: v * 10**-exponent, lambda n: n / 10**-exponent)
            low, high = steps[1](math.floor(steps[0](low))), steps[1](math.ceil(steps[0](high)))
        return replace(self, domain=(float(low), *self.domain[1:-1], float(high)))


def fit_scale(df: DataFrame, value: str, **options) -> Scale:
    """A scale whose domain is the smallest and the greatest ``value`` of ``df``.

    ``options`` are the other fields of :class:`Scale`. Raises ``ValueError``
    where ``df`` holds no value.
    """
    low, high = df.agg(F.min(value).cast("double"), F.max(value).cast("double")).first()
    if low is None:
        raise ValueError(f"{value} has no values to fit a scale to")
    return Scale((low, high), **options)


@dataclass(frozen=True, eq=False)
class GroupScale(Scale):
    """A scale whose domain consists of columns, so that every group of rows has an axis of its own.

    The domain of a log scale has to be positive.
    """

    domain: tuple[Column, ...]

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"kind must be one of {KINDS}")
        if len(self.domain) < 2 or len(self.domain) != len(self.range):
            raise ValueError("domain and range need the same number of points, two at least")

    @property
    def _sign(self) -> int:
        return 1

    def _points(self) -> tuple[list[Column], list[Column]]:
        return [self._bend(d.cast("double")) for d in self.domain], [F.lit(float(r)) for r in self.range]

    def rounded(self) -> GroupScale:
        """As :meth:`Scale.rounded`, for each row's own domain."""
        low, high = self.domain[0].cast("double"), self.domain[-1].cast("double")
        if self.kind == "log":
            places = F.floor(F.log(float(self.base), low) + 1e-12), F.ceil(F.log(float(self.base), high) - 1e-12)
            low, high = (F.pow(F.lit(float(self.base)), place) for place in places)
        else:
            exponent = F.round(F.log10(high - low)) - 1
            # Whole powers of ten, so that the ends come out as short decimals.
            up, down = F.pow(F.lit(10.0), F.greatest(exponent, F.lit(0))), F.pow(F.lit(10.0), F.greatest(-exponent, F.lit(0)))
            rounded = [f(end / up * down) * up / down for f, end in ((F.floor, low), (F.ceil, high))]
            low, high = (F.when(high > low, new).otherwise(end) for new, end in zip(rounded, (low, high)))
        return replace(self, domain=(low, *self.domain[1:-1], high))
