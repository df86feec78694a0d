"""Patient age: text to integer, integer to band."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band labels of the dashboard, in age order, with their inclusive lower bounds.
AGE_BANDS: tuple[tuple[str, int], ...] = (
    ("Crianças (0-11)", -(2**31)),
    ("Adolescentes (12-17)", 12),
    ("Adultos (18-59)", 18),
    ("Idosos (60+)", 60),
)
UNKNOWN_BAND = "Não Informado"

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_age(text: Column | str) -> Column:
    """Age text to INT: surrounding white space ignored, read as a decimal number.

    A whole value within INT range gives that integer ('12', '12.0', '007', '-1');
    anything else ('', 'abc', '11.5', null) gives null. Stays JVM-side: no UDF.
    """
    trimmed = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    number = trimmed.try_cast("decimal(38,18)")
    # The text decides on fractions: the cast rounds digits beyond the 18th away.
    fraction = trimmed.rlike(r"^[^eE]*\.\d*[1-9]\d*$")
    whole = ~fraction & (number == F.floor(number)) & number.between(_INT_MIN, _INT_MAX)
    return F.when(whole, number.try_cast("int")).cast("int")


def age_band(age: Column | str) -> Column:
    """Band of an INT age: under 12 (negatives too), 12-17, 18-59, 60 and over, else unknown."""
    a = _col(age)
    return (
        F.when(a < 12, AGE_BANDS[0][0])
        .when(a.between(12, 17), AGE_BANDS[1][0])
        .when(a.between(18, 59), AGE_BANDS[2][0])
        .when(a >= 60, AGE_BANDS[3][0])
        .otherwise(UNKNOWN_BAND)
    )
