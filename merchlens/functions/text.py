"""Driver-side text helpers for folder names and labels."""

from __future__ import annotations

import math
from decimal import Decimal


def jvm_double_str(x: float) -> str:
    """Format a double the way the JVM prints it (``0.001``, ``1.0E-4``, ``1.0E7``).

    Folder names of rule runs carry their thresholds in this form, so a
    Python caller and a Spark cast to string name the same folder.
    """
    x = float(x)
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    if 1e-3 <= abs(x) < 1e7:
        text = repr(x)
        return text if ("." in text or "e" in text) else text + ".0"
    d = Decimal(repr(x))
    sign, digits, _ = d.as_tuple()
    exponent = d.adjusted()
    digits = list(digits)
    while len(digits) > 1 and digits[-1] == 0:
        digits.pop()
    mantissa = f"{digits[0]}." + ("".join(map(str, digits[1:])) or "0")
    return ("-" if sign else "") + f"{mantissa}E{exponent}"
