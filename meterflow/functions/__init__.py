"""Column expressions used by the operators; all built-in Spark functions."""

from meterflow.functions.cleaning import (
    epoch_to_utc,
    gross_rate,
    gross_total,
    is_bad_quantity,
    variant_number,
    with_clean_quantity,
    with_clean_value,
)
from meterflow.functions.periods import DEFAULT_TZ, local_period, local_time, truncate_ntz
from meterflow.functions.rounding import exact_round

__all__ = [
    "DEFAULT_TZ",
    "epoch_to_utc",
    "exact_round",
    "gross_rate",
    "gross_total",
    "is_bad_quantity",
    "local_period",
    "local_time",
    "truncate_ntz",
    "variant_number",
    "with_clean_quantity",
    "with_clean_value",
]
