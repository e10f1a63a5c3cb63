"""Derived-column jobs and the reporting aggregates over cleaned tickets.

The aggregates are single hash aggregates with map-side partial aggregation, so
a hot customer or product (a large share of all rows) costs one partial row per
map task, not one oversized task. Top-N uses a per-partition top-N then a merge
(TakeOrderedAndProject), never a global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from caseflow.operators.features import (
    AGE_BINS, COMPLEXITY_BINS, CUSTOMER_BIN_COLUMNS, PREVIOUS_TICKET_BINS,
    RESOLUTION_SPEED_BINS, RESPONSE_SPEED_BINS, SATISFACTION_BINS, SERVICE_BIN_COLUMNS,
    STATUS_FLAG_COLUMNS, TENURE_BINS, TIME_COLUMNS, customer_bins, engineer_features,
    service_bins, status_flags, time_features,
)
from caseflow.plans.clean_sql import CLEAN_TICKETS_SQL, sql_q
from caseflow.plans.cleaning import cleaned_tickets, input_version
from caseflow.rules import TICKET_FIELDS
from caseflow.session import job_path

_WITH = f"WITH cleaned AS ({CLEAN_TICKETS_SQL})"


# --- derived columns ----------------------------------------------------------------

def ticket_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolution duration and creation calendar fields per cleaned ticket."""
    f = time_features()
    return cleaned_tickets(spark, tables_dir).select("ticket_id", *[f[c].alias(c) for c in TIME_COLUMNS])


def _sql_cut(col: str, edges, labels, include_lowest=False) -> str:
    whens = []
    for i, label in enumerate(labels):
        lo, hi = edges[i], edges[i + 1]
        op = ">=" if include_lowest and i == 0 else ">"
        whens.append(f"WHEN {col} {op} {lo} AND {col} <= {hi} THEN {sql_q(label)}")
    return "CASE " + " ".join(whens) + " END"


_US = "(epoch_us(ticket_resolved_date) - epoch_us(ticket_created_date))"
TIME_SQL = {
    "resolution_days": f"CAST(floor({_US} / 86400000000.0) AS BIGINT)",
    "resolution_hours_calculated": f"{_US} / 3600000000.0",
    "created_month": "strftime(ticket_created_date, '%B')",
    "created_year": "CAST(year(ticket_created_date) AS INTEGER)",
    "created_day": "strftime(ticket_created_date, '%A')",
    "weekend_ticket": "CASE WHEN isodow(ticket_created_date) >= 6 THEN 'Yes' ELSE 'No' END",
}
CUSTOMER_BIN_SQL = {
    "customer_age_group": _sql_cut("customer_age", *AGE_BINS),
    "tenure_group": _sql_cut("customer_tenure_months", *TENURE_BINS),
    "previous_ticket_group": _sql_cut("previous_tickets", *PREVIOUS_TICKET_BINS),
    "satisfaction_category": _sql_cut("customer_satisfaction_score", *SATISFACTION_BINS, include_lowest=True),
}
SERVICE_BIN_SQL = {
    "resolution_speed": _sql_cut("resolution_time_hours", *RESOLUTION_SPEED_BINS),
    "response_speed": _sql_cut("first_response_time_hours", *RESPONSE_SPEED_BINS),
    "complexity_category": _sql_cut("issue_complexity_score", *COMPLEXITY_BINS),
}
STATUS_FLAG_SQL = {
    "high_priority": "CAST(CASE WHEN priority IN ('High', 'Urgent') THEN 1 ELSE 0 END AS INTEGER)",
    "sla_status": "CASE WHEN sla_breached = 'Yes' THEN 'Breached' ELSE 'Within SLA' END",
    "ticket_status": "CASE WHEN status IN ('Closed', 'Resolved') THEN 'Resolved' ELSE 'Pending' END",
    "resolution_efficiency":
        "CASE WHEN customer_satisfaction_score >= 4 THEN 'Good' ELSE 'Needs Improvement' END",
}


def _select_sql(exprs: dict) -> str:
    return f"{_WITH} SELECT ticket_id, " + ", ".join(f"{v} AS {k}" for k, v in exprs.items()) + " FROM cleaned"


TICKET_TIME_FEATURES_SQL = _select_sql(TIME_SQL)


def ticket_customer_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age, tenure, previous-ticket and satisfaction groups per cleaned ticket."""
    f = customer_bins()
    return cleaned_tickets(spark, tables_dir).select("ticket_id", *[f[c].alias(c) for c in CUSTOMER_BIN_COLUMNS])


TICKET_CUSTOMER_BINS_SQL = _select_sql(CUSTOMER_BIN_SQL)


def ticket_service_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolution speed, response speed and complexity labels per cleaned ticket."""
    f = service_bins()
    return cleaned_tickets(spark, tables_dir).select("ticket_id", *[f[c].alias(c) for c in SERVICE_BIN_COLUMNS])


TICKET_SERVICE_BINS_SQL = _select_sql(SERVICE_BIN_SQL)


def ticket_status_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-priority, SLA, open/resolved and efficiency flags per cleaned ticket."""
    f = status_flags()
    return cleaned_tickets(spark, tables_dir).select("ticket_id", *[f[c].alias(c) for c in STATUS_FLAG_COLUMNS])


TICKET_STATUS_FLAGS_SQL = _select_sql(STATUS_FLAG_SQL)


def write_engineered(cleaned: DataFrame, out_path: str) -> str:
    """Write the engineered table (cleaned columns + 17 derived), replacing it."""
    engineer_features(cleaned).write.mode("overwrite").parquet(out_path)
    return out_path


def engineer_ticket_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The engineered ticket table, written and read back."""
    out = job_path(spark, "engineered", input_version(spark, tables_dir))
    return spark.read.parquet(write_engineered(cleaned_tickets(spark, tables_dir), out))


ENGINEER_TICKET_FEATURES_SQL = (
    f"{_WITH} SELECT {', '.join(TICKET_FIELDS)}, "
    + ", ".join(f"{v} AS {k}" for k, v in {**TIME_SQL, **CUSTOMER_BIN_SQL, **SERVICE_BIN_SQL,
                                           **STATUS_FLAG_SQL}.items())
    + " FROM cleaned"
)


# --- aggregates ---------------------------------------------------------------------

def _count_if(cond) -> F.Column:
    return F.count_if(cond).cast("long")


def sla_breach_by_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets, SLA breaches and breach rate per cleaned priority."""
    t = cleaned_tickets(spark, tables_dir)
    return (
        t.groupBy("priority")
        .agg(F.count(F.lit(1)).alias("tickets"), _count_if(F.col("sla_breached") == "Yes").alias("breached"))
        .withColumn("breach_rate", F.col("breached") / F.col("tickets"))
    )


SLA_BREACH_BY_PRIORITY_SQL = f"""{_WITH}
SELECT priority, count(*) AS tickets, count(*) FILTER (WHERE sla_breached = 'Yes') AS breached,
  count(*) FILTER (WHERE sla_breached = 'Yes') / count(*) AS breach_rate
FROM cleaned GROUP BY priority
"""


def monthly_ticket_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets, resolved tickets and mean resolution hours per month and channel."""
    t = cleaned_tickets(spark, tables_dir).filter(F.col("ticket_created_date").isNotNull())
    return (
        t.groupBy(F.date_format("ticket_created_date", "yyyy-MM").alias("month"), "channel")
        .agg(F.count(F.lit(1)).alias("tickets"),
             _count_if(F.col("status").isin("Closed", "Resolved")).alias("resolved"),
             F.avg("resolution_time_hours").alias("avg_resolution_hours"))
    )


MONTHLY_TICKET_VOLUME_SQL = f"""{_WITH}
SELECT strftime(ticket_created_date, '%Y-%m') AS month, channel, count(*) AS tickets,
  count(*) FILTER (WHERE status IN ('Closed', 'Resolved')) AS resolved,
  avg(resolution_time_hours) AS avg_resolution_hours
FROM cleaned WHERE ticket_created_date IS NOT NULL GROUP BY 1, 2
"""


def resolution_hours_quantiles_by_category(spark: SparkSession, tables_dir: str,
                                           accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of resolution hours per category.

    `percentile_approx` keeps a bounded sketch per group (relative rank error
    1/accuracy), so a huge category never buffers its values."""
    t = cleaned_tickets(spark, tables_dir).filter(
        F.col("category").isNotNull() & F.col("resolution_time_hours").isNotNull())
    q = F.percentile_approx("resolution_time_hours", [0.5, 0.9, 0.99], accuracy)
    return (
        t.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("category", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )


def distinct_customers_by_product(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Tickets and approximate distinct customers (HyperLogLog++) per product."""
    t = cleaned_tickets(spark, tables_dir).filter(F.col("product").isNotNull())
    return t.groupBy("product").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.approx_count_distinct(F.lower("customer_email"), rsd).alias("customers"),
    )


def top_customers_by_tickets(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n customers (lower-cased email) with most cleaned tickets."""
    t = cleaned_tickets(spark, tables_dir).filter(F.col("customer_email").isNotNull())
    per = t.groupBy(F.lower("customer_email").alias("customer_email")).agg(
        F.count(F.lit(1)).alias("tickets"),
        _count_if(F.col("sla_breached") == "Yes").alias("breached"),
        F.min("ticket_created_date").alias("first_created"),
        F.max("ticket_created_date").alias("last_created"),
    )
    top = per.orderBy(F.desc("tickets"), F.asc("customer_email")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("tickets"), F.asc("customer_email")))
    return top.select(rank.cast("int").alias("rank"), "customer_email", "tickets", "breached",
                      "first_created", "last_created")


TOP_CUSTOMERS_BY_TICKETS_SQL = f"""{_WITH}
SELECT CAST(row_number() OVER (ORDER BY tickets DESC, customer_email) AS INTEGER) AS rank, * FROM (
  SELECT lower(customer_email) AS customer_email, count(*) AS tickets,
    count(*) FILTER (WHERE sla_breached = 'Yes') AS breached,
    min(ticket_created_date) AS first_created, max(ticket_created_date) AS last_created
  FROM cleaned WHERE customer_email IS NOT NULL GROUP BY 1
) ORDER BY tickets DESC, customer_email LIMIT 10
"""


def satisfaction_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Satisfaction per customer segment and tenure group."""
    t = cleaned_tickets(spark, tables_dir).withColumn("tenure_group", customer_bins()["tenure_group"])
    score = F.col("customer_satisfaction_score")
    return t.groupBy("customer_segment", "tenure_group").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count(score).alias("rated"),
        F.avg(score).alias("avg_satisfaction"),
        _count_if(score >= 4).alias("good"),
    )


SATISFACTION_BY_SEGMENT_SQL = f"""{_WITH}
SELECT customer_segment, {CUSTOMER_BIN_SQL['tenure_group']} AS tenure_group, count(*) AS tickets,
  count(customer_satisfaction_score) AS rated, avg(customer_satisfaction_score) AS avg_satisfaction,
  count(*) FILTER (WHERE customer_satisfaction_score >= 4) AS good
FROM cleaned GROUP BY 1, 2
"""


def escalation_rate_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Escalations per product, overall and for high-priority tickets."""
    t = cleaned_tickets(spark, tables_dir)
    esc = F.col("escalated") == "Yes"
    high = F.col("priority").isin("High", "Urgent")
    return (
        t.groupBy("product")
        .agg(F.count(F.lit(1)).alias("tickets"), _count_if(esc).alias("escalated"),
             _count_if(high).alias("high_priority"), _count_if(high & esc).alias("high_priority_escalated"))
        .select("product", "tickets", "escalated", (F.col("escalated") / F.col("tickets")).alias("escalation_rate"),
                "high_priority", "high_priority_escalated")
    )


ESCALATION_RATE_BY_PRODUCT_SQL = f"""{_WITH}
SELECT product, count(*) AS tickets, count(*) FILTER (WHERE escalated = 'Yes') AS escalated,
  count(*) FILTER (WHERE escalated = 'Yes') / count(*) AS escalation_rate,
  count(*) FILTER (WHERE priority IN ('High', 'Urgent')) AS high_priority,
  count(*) FILTER (WHERE priority IN ('High', 'Urgent') AND escalated = 'Yes') AS high_priority_escalated
FROM cleaned GROUP BY product
"""
