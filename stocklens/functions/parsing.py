"""Reading values out of raw JSON request bodies.

Bodies are parsed once into a VARIANT column; fields are then read with
their JSON type, so a number, a numeric string, ``false`` and ``null`` stay
distinguishable. Conversions follow the JavaScript rules the request
handlers apply: ``parseInt``, ``parseFloat`` and ``Number``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocklens.functions.text import WS, js_trim

_NUMERIC_TYPE = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"
_INT_PREFIX = rf"^{WS}*([+-]?[0-9]+)"
_FLOAT_PREFIX = rf"^{WS}*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
_DECIMAL_WHOLE = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def parse_body(body: Column) -> Column:
    """Parse a JSON text into a VARIANT; malformed text gives NULL."""
    return F.try_parse_json(body)


class Field:
    """One key of a parsed body, with typed accessors.

    Built from a VARIANT column, each accessor repeats the lookup; built
    with :func:`stage_fields`, the lookups are computed once into columns
    and the accessors refer to those, which keeps generated code small.
    """

    def __init__(self, v: Column | None, key: str, staged: str | None = None):
        if staged is not None:
            self.raw = F.col(f"{staged}_raw")
            self.kind = F.col(f"{staged}_kind")
            self.text = F.col(f"{staged}_text")
            return
        self.raw = F.try_variant_get(v, f"$.{key}", "variant")
        self.kind = F.schema_of_variant(self.raw)
        self.text = F.try_variant_get(v, f"$.{key}", "string")

    @property
    def absent(self) -> Column:
        return self.raw.isNull()

    @property
    def is_null(self) -> Column:
        return self.kind == F.lit("VOID")

    @property
    def missing(self) -> Column:
        """Absent or JSON null (``=== undefined || === null``)."""
        return self.absent | self.is_null

    @property
    def is_string(self) -> Column:
        return self.kind == F.lit("STRING")

    @property
    def is_number(self) -> Column:
        return self.kind.rlike(_NUMERIC_TYPE)

    @property
    def is_bool(self) -> Column:
        return self.kind == F.lit("BOOLEAN")

    @property
    def number(self) -> Column:
        return F.try_variant_get(self.raw, "$", "double")

    @property
    def falsy(self) -> Column:
        """JavaScript falsiness: absent, null, false, 0 or the empty string."""
        return (self.missing
                | (self.is_bool & (self.text == F.lit("false")))
                | (self.is_number & (self.number == F.lit(0.0)))
                | (self.is_string & (self.text == F.lit(""))))

    @property
    def present_text(self) -> Column:
        """The value as text, NULL when absent or JSON null."""
        return F.when(self.missing, F.lit(None).cast("string")).otherwise(self.text)


def stage_fields(df, keys, body: str = "body", prefix: str = "_f"):
    """Parse ``body`` once and add raw value, JSON type and text columns for
    each key. Returns the new DataFrame and a :class:`Field` per key."""
    v = parse_body(F.col(body))
    staged = df.withColumn(f"{prefix}_v", v)
    cols = {}
    for k in keys:
        name = f"{prefix}_{k}"
        raw = F.try_variant_get(F.col(f"{prefix}_v"), f"$.{k}", "variant")
        cols[f"{name}_raw"] = raw
        cols[f"{name}_text"] = F.try_variant_get(F.col(f"{prefix}_v"), f"$.{k}", "string")
    staged = staged.withColumns(cols)
    staged = staged.withColumns({f"{prefix}_{k}_kind": F.schema_of_variant(F.col(f"{prefix}_{k}_raw"))
                                 for k in keys})
    return staged, {k: Field(None, k, staged=f"{prefix}_{k}") for k in keys}


def leading_int(text: Column) -> Column:
    """``parseInt(text, 10)``: optional sign and leading digits after blanks.

    NULL when there are no digits or the value does not fit a bigint.
    """
    digits = F.regexp_extract(text, _INT_PREFIX, 1)
    return F.when(digits == F.lit(""), F.lit(None).cast("bigint")).otherwise(
        digits.try_cast("bigint"))


def positive_int(text: Column) -> Column:
    """Leading integer when it is a positive integer, else NULL."""
    n = leading_int(text)
    return F.when(n > F.lit(0), n)


def leading_decimal_text(text: Column) -> Column:
    """``parseFloat``'s numeric prefix as text, NULL when there is none."""
    prefix = F.regexp_extract(text, _FLOAT_PREFIX, 1)
    return F.when(prefix == F.lit(""), F.lit(None).cast("string")).otherwise(prefix)


def cents(number_text: Column) -> Column:
    """Exact decimal value of a numeric text rounded to cents, halves away
    from zero; NULL when it does not fit decimal(10,2)."""
    exact = number_text.try_cast("decimal(38,12)")
    return F.round(exact, 2).try_cast("decimal(10,2)")


def _radix_number(literal: Column, base: int) -> Column:
    """Value of a ``0x``, ``0o`` or ``0b`` literal of any length, as a double
    (infinite when it is too large for one)."""
    digits = F.regexp_extract_all(F.lower(F.substring(literal, 3, 1 << 30)), F.lit("."), F.lit(0))
    return F.aggregate(digits, F.lit(0.0), lambda total, digit: total * F.lit(float(base))
                       + (F.instr(F.lit("0123456789abcdef"), digit) - 1).cast("double"))


def js_number(f: Field) -> Column:
    """``Number(value)`` for a body field, as a double.

    Strings are trimmed; the empty string is 0; decimal, exponent, hex,
    octal and binary literals convert; ``Infinity`` gives an infinite value;
    anything else gives NaN. ``true`` is 1 and ``false`` 0. Missing values
    give NULL.
    """
    t = js_trim(f.text)
    nan = F.lit(float("nan"))
    from_string = (
        F.when(t == F.lit(""), F.lit(0.0))
        .when(t.rlike(_DECIMAL_WHOLE), t.try_cast("double"))
        .when(t.rlike(r"^\+?Infinity$"), F.lit(float("inf")))
        .when(t == F.lit("-Infinity"), F.lit(float("-inf")))
        .when(t.rlike(r"^0[xX][0-9a-fA-F]+$"), _radix_number(t, 16))
        .when(t.rlike(r"^0[oO][0-7]+$"), _radix_number(t, 8))
        .when(t.rlike(r"^0[bB][01]+$"), _radix_number(t, 2))
        .otherwise(nan))
    return (F.when(f.missing, F.lit(None).cast("double"))
            .when(f.is_number, f.number)
            .when(f.is_bool, F.when(f.text == F.lit("true"), F.lit(1.0)).otherwise(F.lit(0.0)))
            .when(f.is_string, from_string)
            .otherwise(nan))


def finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def js_number_of_text(text: Column) -> Column:
    """``Number(text)`` for a text value (a path parameter, say), as a double."""
    t = js_trim(text)
    nan = F.lit(float("nan"))
    return (F.when(text.isNull(), F.lit(None).cast("double"))
            .when(t == F.lit(""), F.lit(0.0))
            .when(t.rlike(_DECIMAL_WHOLE), t.try_cast("double"))
            .when(t.rlike(r"^\+?Infinity$"), F.lit(float("inf")))
            .when(t == F.lit("-Infinity"), F.lit(float("-inf")))
            .when(t.rlike(r"^0[xX][0-9a-fA-F]+$"),
                  _radix_number(t, 16))
            .when(t.rlike(r"^0[oO][0-7]+$"), _radix_number(t, 8))
            .when(t.rlike(r"^0[bB][01]+$"), _radix_number(t, 2))
            .otherwise(nan))


def positive_whole(x: Column) -> Column:
    """A double that is a positive integer, as bigint; else NULL
    (``Number.isInteger(x) && x > 0``)."""
    ok = finite(x) & (x > F.lit(0.0)) & (x == F.floor(x).cast("double"))
    return F.when(ok, x.try_cast("bigint"))
