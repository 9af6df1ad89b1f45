"""Column expressions that clean raw payload fields.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.rounding import exact_round
from meterflow.schemas import VAT_FACTOR

# A decimal number with optional sign, fraction and exponent, as text,
# with optional surrounding white space.
NUMERIC_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def variant_number(v: Column) -> Column:
    """The double held by a VARIANT number or numeric string, else NULL.

    A number's text (as the JSON gave it) and a string's own text are both
    read as text; only a decimal number with optional sign and exponent,
    after trimming surrounding white space, is accepted.  JSON null,
    booleans, other text, objects, arrays and non-finite values give NULL.
    """
    number = _unbounded_number(v)
    return F.when(_is_finite(number), number)


def _unbounded_number(v: Column) -> Column:
    """Like ``variant_number``, but a number beyond the range of doubles is infinite.

    The text is mentioned once, as each mention would read the VARIANT again, which
    takes longer than all other cleaning of a point.
    """
    # No match gives the empty text, which is no number.  The cast ignores the
    # surrounding white space the pattern allows.
    return F.regexp_extract(F.try_variant_get(v, "$", "string"), NUMERIC_TEXT, 0).try_cast("double")


def _with_number(df: DataFrame, raw: str, number: str) -> DataFrame:
    """Add ``_unbounded_number`` of a VARIANT column; what isn't finite may also be NaN here.

    Nearly all values are JSON numbers, whose JSON text can be cast as it is; getting
    at a VARIANT's content takes several times as long.  Only texts are looked into.
    The JSON has its own column, so that it is written once for each value.
    """
    text = f"{number}_json"
    is_text = F.col(text).startswith('"')
    staged = df.withColumn(text, F.to_json(raw))
    read = F.when(is_text, _unbounded_number(F.col(raw))).otherwise(F.col(text).try_cast("double"))
    return staged.withColumn(number, read).drop(text)


def _is_finite(number: Column) -> Column:
    """Whether there is a number, and a finite one."""
    return F.coalesce(F.abs(number) < F.lit(float("inf")), F.lit(False))


def with_clean_value(
    df: DataFrame,
    raw: str,
    out: str = "value",
    invalid: str | None = "is_invalid",
    digits: int = 3,
) -> DataFrame:
    """Add a cleaned reading value computed from the VARIANT column ``raw``.

    Absent (SQL NULL) is 0.0; numbers and numeric strings are rounded to
    ``digits`` places on their exact binary value; JSON null and anything
    unusable is NULL.  ``invalid`` flags a value that was given (not absent,
    not JSON null) but could not be used.  The number is staged in its own
    column so the rounding expression refers to it, not to a copy of it.
    """
    num = f"_{out}_number"
    staged = _with_number(df, raw, num)
    staged = staged.withColumn(
        out,
        F.when(F.col(raw).isNull(), F.lit(0.0)).when(_is_finite(F.col(num)), exact_round(F.col(num), digits)),
    )
    if invalid:
        staged = staged.withColumn(
            invalid,
            F.col(raw).isNotNull() & ~F.is_variant_null(F.col(raw)) & ~_is_finite(F.col(num)),
        )
    return staged.drop(num)


def with_clean_quantity(df: DataFrame, raw: str, out: str = "quantity") -> DataFrame:
    """Add an item quantity as DECIMAL(18,3): absent is 0; numbers and numeric
    strings are rounded to 3 places on their exact binary value; JSON null or
    junk is NULL (which voids the invoice response)."""
    num = f"_{out}_number"
    staged = _with_number(df, raw, num)
    staged = staged.withColumn(
        out,
        F.when(F.col(raw).isNull(), F.lit(0).cast("decimal(18,3)")).otherwise(
            exact_round(F.col(num), 3).try_cast("decimal(18,3)")
        ),
    )
    return staged.drop(num)


def is_bad_quantity(v: Column) -> Column:
    """A quantity that is given but is not a number that fits DECIMAL(18,3)."""
    number = _unbounded_number(v)
    return v.isNotNull() & F.coalesce(F.abs(number) >= F.lit(1e15), F.lit(True))


def epoch_to_utc(seconds: Column) -> Column:
    """Epoch seconds as a UTC wall-clock TIMESTAMP_NTZ, whatever the session
    or host zone, and valid past 2038."""
    return F.timestamp_add("SECOND", seconds, F.expr(_EPOCH))


def gross_total(total: Column, part_vat: Column) -> Column:
    """Item total plus the whole part's VAT, in doubles, rounded to 2 places."""
    return exact_round(total + part_vat, 2).try_cast("decimal(18,2)")


def gross_rate(rate: Column, vat_factor: float = VAT_FACTOR) -> Column:
    """Net unit rate times the VAT factor, in doubles, rounded to 2 places."""
    return exact_round(rate * F.lit(vat_factor), 2).try_cast("decimal(18,2)")
