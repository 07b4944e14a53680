"""Column expressions: product-name rules, price parsing, rounding, time, labels."""

from . import names, numeric, timefn

__all__ = ["names", "numeric", "timefn"]
