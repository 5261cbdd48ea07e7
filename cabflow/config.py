"""Fixed parameters of the trip model: services, date bounds, accepted codes."""

from __future__ import annotations

from dataclasses import dataclass

# Pickups accepted by staging: from the first bound to the second, both inclusive.
# The upper bound is midnight at the start of 2023-12-31: a pickup later that day is out.
PICKUP_LOWER_BOUND = "2009-01-01 00:00:00"
PICKUP_UPPER_BOUND = "2023-12-31 00:00:00"

# Payment type codes accepted by the data checks.
ACCEPTED_PAYMENT_TYPES = (1, 2, 3, 4, 5, 6)

# Exact scale of money and distance columns after staging.
MONEY_TYPE = "decimal(38,9)"

SERVICES = ("yellow", "green", "fhv", "fhvhv")
TAXI_SERVICES = ("yellow", "green")


@dataclass(frozen=True)
class ServiceSpec:
    """What differs between the trip services at ingest and staging."""

    name: str
    # Lower-case names of the columns holding times, parsed to timestamp_ntz at ingest.
    time_columns: tuple[str, ...]
    pickup_column: str
    dropoff_column: str
    # Whether the load step fills a missing passenger count with 0.
    fills_passenger_count: bool
    # Label used in the fact table and marts.
    service_type: str


SERVICE_SPECS = {
    "yellow": ServiceSpec(
        "yellow",
        ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        True,
        "Yellow",
    ),
    "green": ServiceSpec(
        "green",
        ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
        "lpep_pickup_datetime",
        "lpep_dropoff_datetime",
        True,
        "Green",
    ),
    "fhv": ServiceSpec(
        "fhv",
        ("pickup_datetime", "dropoff_datetime"),
        "pickup_datetime",
        "dropoff_datetime",
        False,
        "FHV",
    ),
    "fhvhv": ServiceSpec(
        "fhvhv",
        ("request_datetime", "pickup_datetime", "dropoff_datetime"),
        "pickup_datetime",
        "dropoff_datetime",
        False,
        "FHVHV",
    ),
}


def service_spec(service: str) -> ServiceSpec:
    """Return the spec of a service, rejecting unknown names."""
    try:
        return SERVICE_SPECS[service]
    except KeyError:
        raise ValueError(
            f"unknown service {service!r}; expected one of {', '.join(SERVICES)}"
        ) from None


# Columns of each service's lake and their types, whatever types a delivered file has.
LAKE_COLUMNS = {
    "yellow": (
        "vendorid long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count double, "
        "trip_distance double, ratecodeid double, store_and_fwd_flag string, pulocationid long, dolocationid long, "
        "payment_type double, fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double, "
        "improvement_surcharge double, total_amount double, congestion_surcharge double, airport_fee double"
    ),
    "green": (
        "vendorid long, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, store_and_fwd_flag string, "
        "ratecodeid double, pulocationid long, dolocationid long, passenger_count double, trip_distance double, "
        "fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double, ehail_fee double, "
        "improvement_surcharge double, total_amount double, payment_type double, trip_type double, congestion_surcharge double"
    ),
    "fhv": (
        "dispatching_base_num string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pulocationid double, "
        "dolocationid double, sr_flag double, affiliated_base_number string"
    ),
    "fhvhv": (
        "hvfhs_license_num string, dispatching_base_num string, originating_base_num string, request_datetime timestamp_ntz, "
        "on_scene_datetime timestamp_ntz, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pulocationid long, "
        "dolocationid long, trip_miles double, trip_time long, base_passenger_fare double, tolls double, bcf double, "
        "sales_tax double, congestion_surcharge double, airport_fee double, tips double, driver_pay double, "
        "shared_request_flag string, shared_match_flag string, access_a_ride_flag string, wav_request_flag string, "
        "wav_match_flag string"
    ),
}
