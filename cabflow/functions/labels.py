"""Code-to-label lookups. An unlisted code gives NULL, on purpose."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vendor codes of the taxi feeds and their company names.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies, LLC",
    2: "VeriFone Inc.",
}

# Payment type codes of the taxi feeds.
PAYMENT_TYPE_DESCRIPTIONS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# Rate codes of the taxi feeds.
RATE_DESCRIPTIONS = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}

# High-volume for-hire licence numbers and their companies; matched as exact text.
COMPANY_NAMES = {
    "HV0002": "Juno",
    "HV0003": "Uber",
    "HV0004": "Via",
    "HV0005": "Lyft",
}


def _lookup(code: Column, mapping: dict) -> Column:
    """A CASE chain without ELSE, so unlisted codes (and NULL) give NULL."""
    expr = None
    for key, label in mapping.items():
        expr = (F.when if expr is None else expr.when)(code == F.lit(key), F.lit(label))
    return expr


def vendor_name(vendorid: Column) -> Column:
    return _lookup(vendorid, VENDOR_NAMES)


def payment_type_description(payment_type: Column) -> Column:
    return _lookup(payment_type, PAYMENT_TYPE_DESCRIPTIONS)


def rate_description(ratecodeid: Column) -> Column:
    return _lookup(ratecodeid, RATE_DESCRIPTIONS)


def company_name(hvfhs_license_num: Column) -> Column:
    return _lookup(hvfhs_license_num, COMPANY_NAMES)


def relabel_service_zone(service_zone: Column) -> Column:
    """Replace every 'Boro' with 'Green' (case-sensitive): 'Boro Zone' -> 'Green Zone'."""
    return F.replace(service_zone, F.lit("Boro"), F.lit("Green"))
