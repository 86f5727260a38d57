"""The declared data tests of the star schema's models and seeds (34 in all)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ridelake.quality.checks import DataTest

SERVICES = ["Green", "Yellow"]


def fact_tests(fact: DataFrame, zones_dim: DataFrame, model: str = "") -> list[DataTest]:
    """The trip fact's nine tests."""
    return [
        DataTest("unique", "trip_id", model=model),
        DataTest("not_null", "trip_id", model=model),
        DataTest("not_null", "vendor_id", model=model),
        DataTest("not_null", "service_type", model=model),
        DataTest("not_null", "pickup_datetime", model=model),
        DataTest("not_null", "total_amount", model=model),
        DataTest("accepted_values", "service_type", values=SERVICES, model=model),
        DataTest("relationships", "pickup_location_id", parent=zones_dim,
                 parent_field="location_id", model=model),
        DataTest("relationships", "dropoff_location_id", parent=zones_dim,
                 parent_field="location_id", model=model),
    ]


def all_model_tests(models: dict[str, DataFrame]) -> list[tuple[DataFrame, list[DataTest]]]:
    """Every declared test, grouped by the model it runs on.

    ``models`` holds stg_green, stg_yellow, stg_fhv, int_trips, dim_zones,
    dim_vendors, fct_trips, fct_monthly_zone_revenue and payment_lookup.
    """
    m = models
    return [
        (m["stg_fhv"], [DataTest("not_null", "pickup_datetime", model="stg_fhv")]),
        (m["stg_green"], [DataTest("not_null", "vendor_id", model="stg_green"),
                          DataTest("not_null", "pickup_datetime", model="stg_green")]),
        (m["stg_yellow"], [DataTest("not_null", "vendor_id", model="stg_yellow"),
                           DataTest("not_null", "pickup_datetime", model="stg_yellow")]),
        (m["int_trips"], [
            DataTest("unique", "trip_id", model="int_trips"),
            DataTest("not_null", "trip_id", model="int_trips"),
            DataTest("not_null", "vendor_id", model="int_trips"),
            DataTest("not_null", "service_type", model="int_trips"),
            DataTest("accepted_values", "service_type", values=SERVICES, model="int_trips"),
            DataTest("not_null", "pickup_datetime", model="int_trips"),
            DataTest("not_null", "total_amount", model="int_trips"),
        ]),
        (m["dim_zones"], [DataTest("unique", "location_id", model="dim_zones"),
                          DataTest("not_null", "location_id", model="dim_zones")]),
        (m["dim_vendors"], [DataTest("unique", "vendor_id", model="dim_vendors"),
                            DataTest("not_null", "vendor_id", model="dim_vendors")]),
        (m["fct_trips"], fact_tests(m["fct_trips"], m["dim_zones"], model="fct_trips")),
        (m["fct_monthly_zone_revenue"], [
            DataTest("unique_combination", columns=["pickup_zone", "revenue_month", "service_type"],
                     model="fct_monthly_zone_revenue"),
            DataTest("not_null", "pickup_zone", model="fct_monthly_zone_revenue"),
            DataTest("not_null", "revenue_month", model="fct_monthly_zone_revenue"),
            DataTest("not_null", "service_type", model="fct_monthly_zone_revenue"),
            DataTest("accepted_values", "service_type", values=SERVICES,
                     model="fct_monthly_zone_revenue"),
            DataTest("not_null", "revenue_monthly_total_amount", model="fct_monthly_zone_revenue"),
            DataTest("not_null", "total_monthly_trips", model="fct_monthly_zone_revenue"),
        ]),
        (m["payment_lookup"], [DataTest("unique", "payment_type", model="payment_lookup"),
                               DataTest("not_null", "payment_type", model="payment_lookup")]),
    ]
