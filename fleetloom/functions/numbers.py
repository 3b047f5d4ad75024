"""Numbers from text, and numbers back to text as the stored documents print them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetloom.functions.text import strip_unicode_space

# Optional sign, digits with an optional point (or a point and digits), optional exponent.
NUMBER_SHAPE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_numeric(col: Column | str) -> Column:
    """Text to double, null when the trimmed text is not a plain decimal number.

    The shape check comes first because a bare cast also accepts ``NaN``, ``12d`` and
    hexadecimal floats. There is no locale handling: ``1,5`` is null.
    """
    return F.regexp_extract(strip_unicode_space(_col(col)), NUMBER_SHAPE, 0).try_cast("double")


def _relayout(java_text: Column) -> Column:
    """Python float layout from Spark's shortest text of a positive double.

    Runs as nested lambdas so each intermediate is computed once per value; it is only
    reached for magnitudes where Spark and Python lay the digits out differently.
    """

    def split(s: Column) -> Column:
        s = F.upper(s)
        has_e = s.contains("E")
        mant = F.when(has_e, F.substring_index(s, "E", 1)).otherwise(s)
        return F.struct(
            F.substring_index(mant, ".", 1).alias("i"),
            F.when(mant.contains("."), F.substring_index(mant, ".", -1)).otherwise(F.lit("")).alias("f"),
            F.when(has_e, F.substring_index(s, "E", -1).cast("int")).otherwise(F.lit(0)).alias("e"),
        )

    def digits(p: Column) -> Column:
        all_digits = F.concat(p["i"], p["f"])
        no_lead = F.regexp_replace(all_digits, "^0+", "")
        return F.struct(
            F.regexp_replace(no_lead, "0+$", "").alias("d"),
            (F.length(p["i"]) + p["e"] - (F.length(all_digits) - F.length(no_lead))).alias("p"),
        )

    def layout(q: Column) -> Column:
        d, point = q["d"], q["p"]
        n = F.length(d)
        x = point - 1
        fixed = (
            F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), d))
            .when(point >= n, F.concat(d, F.repeat(F.lit("0"), point - n), F.lit(".0")))
            .otherwise(F.concat(F.left(d, point), F.lit("."), F.substr(d, point + 1)))
        )
        sci = F.concat(
            F.left(d, F.lit(1)),
            F.when(n > 1, F.concat(F.lit("."), F.substr(d, F.lit(2)))).otherwise(F.lit("")),
            F.lit("e"),
            F.when(x < 0, F.lit("-")).otherwise(F.lit("+")),
            F.lpad(F.abs(x).cast("string"), 2, "0"),
        )
        return F.when(d == "", F.lit("0.0")).when(x.between(-4, 15), fixed).otherwise(sci)

    parts = F.transform(F.array(java_text), split)
    nums = F.transform(parts, digits)
    return F.transform(nums, layout)[0]


def python_float_text(col: Column | str) -> Column:
    """Shortest round-trip text of a double, laid out as Python prints floats.

    Fixed notation with at least one fraction digit for decimal exponents -4..15
    (``50.0``, ``0.0001``), otherwise ``d.ddde+XX``. The digits come from Spark's own
    shortest rendering; between 1e-3 and 1e7 Spark already lays them out the same way,
    so only values outside that range are rearranged.
    """

    def render(d: Column) -> Column:
        a = F.abs(d)
        # Negative zero keeps its sign, which no comparison shows.
        sign = F.when((d < 0) | (d.cast("string") == "-0.0"), F.lit("-")).otherwise(F.lit(""))
        return (
            F.when(d.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(d), F.lit("nan"))
            .when(d == float("inf"), F.lit("inf"))
            .when(d == float("-inf"), F.lit("-inf"))
            .when((a >= 1e-3) & (a < 1e7), d.cast("string"))
            .otherwise(F.concat(sign, _relayout(_shortest_digits(a))))
        )

    # A lambda names its argument, so a number that is costly to get is computed once, not for each test.
    return F.transform(F.array(_col(col)), render)[0]


def _shortest_digits(a: Column) -> Column:
    """Shortest round-trip scientific text of a positive double.

    Spark's own rendering can carry one digit too many for large magnitudes, so the
    15- and 16-digit roundings are tried first and kept when they read back exactly.
    """
    p15 = F.format_string("%.14e", a)
    p16 = F.format_string("%.15e", a)
    return F.coalesce(
        F.when(p15.cast("double") == a, p15),
        F.when(p16.cast("double") == a, p16),
        F.format_string("%.16e", a),
    )


def whole_number_text(col: Column | str) -> Column:
    """A number as text: whole values without a fraction (``2``), others as floats print."""

    def render(d: Column) -> Column:
        whole = (~F.isnan(d)) & (F.abs(d) < 9.2e18) & (d == F.floor(d))
        return F.when(whole, d.cast("bigint").cast("string")).otherwise(python_float_text(d))

    # A lambda names its argument, so the number is written out and computed once.
    return F.transform(F.array(_col(col)), render)[0]

def unit_price(amount: Column | str, qty: Column | str) -> Column:
    """Amount divided by quantity as a double; null when either is null or qty is 0."""
    a, q = _col(amount), _col(qty)
    return F.when(q != 0, F.try_divide(a, q))
