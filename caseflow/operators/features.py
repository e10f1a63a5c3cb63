"""Derived ticket columns: durations, calendar fields, labelled bins and flags.
All are row-local projections (no shuffle), built from built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.values import cut

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Bin edges and labels of the derived groups; bins are right-closed (a, b].
AGE_BINS = ((0, 18, 25, 35, 45, 60, 120), ("Below 18", "18-25", "26-35", "36-45", "46-60", "60+"))
TENURE_BINS = ((0, 12, 36, 60, 120, 720), ("New", "Regular", "Experienced", "Loyal", "Very Loyal"))
PREVIOUS_TICKET_BINS = ((-1, 2, 5, 10, 500), ("Low", "Medium", "High", "Very High"))
SATISFACTION_BINS = ((0, 2, 3, 4, 5), ("Poor", "Average", "Good", "Excellent"))
RESOLUTION_SPEED_BINS = ((0, 24, 72, 10000), ("Fast", "Medium", "Slow"))
RESPONSE_SPEED_BINS = ((0, 2, 8, 500), ("Fast", "Medium", "Slow"))
COMPLEXITY_BINS = ((0, 3, 7, 10), ("Low", "Medium", "High"))

TIME_COLUMNS = ("resolution_days", "resolution_hours_calculated", "created_month",
                "created_year", "created_day", "weekend_ticket")
CUSTOMER_BIN_COLUMNS = ("customer_age_group", "tenure_group", "previous_ticket_group",
                        "satisfaction_category")
SERVICE_BIN_COLUMNS = ("resolution_speed", "response_speed", "complexity_category")
STATUS_FLAG_COLUMNS = ("high_priority", "sla_status", "ticket_status", "resolution_efficiency")
DERIVED_COLUMNS = TIME_COLUMNS + CUSTOMER_BIN_COLUMNS + SERVICE_BIN_COLUMNS + STATUS_FLAG_COLUMNS


def _elapsed_micros(start: str, end: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end))


def time_features(created: str = "ticket_created_date",
                  resolved: str = "ticket_resolved_date") -> dict[str, Column]:
    micros = _elapsed_micros(created, resolved)
    c = F.col(created)
    return {
        "resolution_days": F.floor(micros / F.lit(MICROS_PER_DAY)).cast("long"),
        "resolution_hours_calculated": micros / F.lit(float(MICROS_PER_HOUR)),
        "created_month": F.date_format(c, "MMMM"),
        "created_year": F.year(c).cast("int"),
        "created_day": F.date_format(c, "EEEE"),
        # weekday(): Monday = 0 .. Sunday = 6
        "weekend_ticket": F.when(F.weekday(c) >= 5, F.lit("Yes")).otherwise(F.lit("No")),
    }


def customer_bins() -> dict[str, Column]:
    return {
        "customer_age_group": cut("customer_age", *AGE_BINS),
        "tenure_group": cut("customer_tenure_months", *TENURE_BINS),
        "previous_ticket_group": cut("previous_tickets", *PREVIOUS_TICKET_BINS),
        "satisfaction_category": cut("customer_satisfaction_score", *SATISFACTION_BINS,
                                     include_lowest=True),
    }


def service_bins() -> dict[str, Column]:
    return {
        "resolution_speed": cut("resolution_time_hours", *RESOLUTION_SPEED_BINS),
        "response_speed": cut("first_response_time_hours", *RESPONSE_SPEED_BINS),
        "complexity_category": cut("issue_complexity_score", *COMPLEXITY_BINS),
    }


def status_flags() -> dict[str, Column]:
    return {
        "high_priority": F.when(F.col("priority").isin("High", "Urgent"), F.lit(1)).otherwise(F.lit(0)),
        "sla_status": F.when(F.col("sla_breached") == "Yes", F.lit("Breached")).otherwise(F.lit("Within SLA")),
        "ticket_status": F.when(F.col("status").isin("Closed", "Resolved"), F.lit("Resolved"))
                          .otherwise(F.lit("Pending")),
        "resolution_efficiency": F.when(F.col("customer_satisfaction_score") >= 4, F.lit("Good"))
                                  .otherwise(F.lit("Needs Improvement")),
    }


def engineer_features(df: DataFrame) -> DataFrame:
    """Append the 17 derived columns, in their documented order."""
    derived = {**time_features(), **customer_bins(), **service_bins(), **status_flags()}
    return df.select(*df.columns, *[derived[c].alias(c) for c in DERIVED_COLUMNS])
