"""Column-level building blocks: labels, trip keys, exact casts and calendar helpers.

Every function here maps Columns to a Column made of built-in Spark expressions,
so they stay inside whole-stage code generation.
"""

from cabflow.functions.casts import (
    exact_mean,
    nan_to_null,
    round_to_long,
    to_money,
)
from cabflow.functions.keys import surrogate_key, timestamp_key_text
from cabflow.functions.labels import (
    company_name,
    payment_type_description,
    rate_description,
    relabel_service_zone,
    vendor_name,
)
from cabflow.functions.time import (
    month_start,
    pickup_date,
    seconds_between,
    weekday_monday_first,
)

__all__ = [
    "company_name",
    "exact_mean",
    "month_start",
    "nan_to_null",
    "payment_type_description",
    "pickup_date",
    "rate_description",
    "relabel_service_zone",
    "round_to_long",
    "seconds_between",
    "surrogate_key",
    "timestamp_key_text",
    "to_money",
    "vendor_name",
    "weekday_monday_first",
]
