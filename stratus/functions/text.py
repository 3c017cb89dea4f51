"""Text rendering of numbers as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratus.functions.parsing import col_of

_SCI = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"


def shortest_float_text(c) -> Column:
    """The shortest decimal text that reads back as the same double.

    Spark already prints the shortest digits; this only rewrites its exponent
    form so that plain notation covers 1e-4 <= |x| < 1e16 and the exponent
    form reads like ``1e-05`` or ``1.5e+16`` elsewhere.
    """
    s = col_of(c).cast("string")
    sign = F.regexp_extract(s, _SCI, 1)
    lead = F.regexp_extract(s, _SCI, 2)
    frac = F.regexp_extract(s, _SCI, 3)
    exp = F.regexp_extract(s, _SCI, 4).try_cast("int")
    digits = F.concat(lead, F.when(frac == "0", F.lit("")).otherwise(frac))
    n = F.length(digits)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    whole = F.concat(sign, digits, F.repeat(F.lit("0"), exp + 1 - n), F.lit(".0"))
    split = F.concat(sign, F.substring(digits, F.lit(1), exp + 1), F.lit("."),
                     F.substring(digits, exp + 2, n))
    plain = F.when(exp < 0, small).when(n <= exp + 1, whole).otherwise(split)
    mantissa = F.concat(lead, F.when(frac == "0", F.lit("")).otherwise(F.concat(F.lit("."), frac)))
    exp_text = F.concat(F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
                        F.lpad(F.abs(exp).cast("string"), 2, "0"))
    scientific = F.concat(sign, mantissa, F.lit("e"), exp_text)
    rewritten = F.when((exp >= -4) & (exp < 16), plain).otherwise(scientific)
    return F.when(s.rlike(_SCI), rewritten).otherwise(s)
