"""Cleaning and derived-column rules on small rows built here (made up for the
tests), including odd values."""

import datetime as dt

from pyspark.sql import functions as F

from caseflow.functions.strings import normalize_text, strip_to_null, title_case, word_tokens
from caseflow.functions.values import cut, parse_decimal, parse_positive_id, parse_timestamp
from caseflow.operators import cleaning as C
from caseflow.operators import features as FE
from caseflow.operators.text import bigrams, english_stop_words, remove_stop_words


def one_col(spark, values, name="v", dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def test_key_parsing(spark):
    vals = [None, "abc", "0", "-5", "7.9", " 42 ", "123.0", "0.5", "1e", "inf", "TCK-9", "1e3",
            "12345678901", "99999999999999999999", "+8", ".5", "5."]
    got = [r[0] for r in one_col(spark, vals).select(parse_positive_id("v")).collect()]
    assert got == [None, None, None, None, 7, 42, 123, None, None, None, None, 1000, 12345678901, None, 8,
                   None, 5]


def test_decimal_parsing(spark):
    vals = ["old", "34.0", " 7 ", "fast", "inf", "", "nan", "1e2", "-3.5", None]
    got = [r[0] for r in one_col(spark, vals).select(parse_decimal("v")).collect()]
    assert got == [None, 34.0, 7.0, None, None, None, None, 100.0, -3.5, None]


def test_dates(spark):
    vals = ["2024-01-10", "2024-01-10 13:45:00", "31/02/2024", "2024-02-31", "TBD", " 2024-03-01 ", None]
    got = [r[0] for r in one_col(spark, vals).select(parse_timestamp("v")).collect()]
    assert got == [dt.datetime(2024, 1, 10), dt.datetime(2024, 1, 10, 13, 45), None, None, None,
                   dt.datetime(2024, 3, 1), None]


def test_resolved_before_created_is_nulled_and_counted(spark):
    df = spark.createDataFrame([("2024-01-10", "2024-01-09"), ("not a date", "2024-01-09"), ("2024-01-10", None)],
                               "ticket_created_date string, ticket_resolved_date string")
    out = C.repair_dates(df).collect()
    assert out[0]["ticket_resolved_date"] is None and out[0][C.flag_name("date_corrected")] == 1
    assert out[1]["ticket_created_date"] is None and out[1][C.flag_name("date_invalid", "ticket_created_date")] == 1
    assert out[1]["ticket_resolved_date"] == dt.datetime(2024, 1, 9)
    assert out[2][C.flag_name("date_corrected")] == 0


def test_emails(spark):
    df = one_col(spark, ["a@example.com", "a@b", None, " UP@EXAMPLE.COM ", "name.at.example.com"], "customer_email")
    out = C.validate_emails(df).collect()
    assert [r["customer_email"] for r in out] == ["a@example.com", None, None, "UP@EXAMPLE.COM", None]
    assert sum(r[C.flag_name("email_invalid")] for r in out) == 3


def test_flags(spark):
    df = one_col(spark, ["YES", "y", "0.0", "maybe", None], "escalated")
    out = C.standardize_flags(df, ["escalated"]).collect()
    assert [r["escalated"] for r in out] == ["Yes", "Yes", "No", None, None]
    assert sum(r[C.flag_name("bool", "escalated")] for r in out) == 3


def test_categories(spark):
    df = spark.createDataFrame([("MED", "web-form"), ("critical", "EMAIL"), (" High ", None)],
                               "priority string, channel string")
    out = C.standardize_categories(df, {"priority": ("Low", "Medium", "High", "Urgent"),
                                        "channel": ("Chat", "Email", "Phone", "Social Media", "Web Form")},
                                   {"priority": {"med": "Medium"}}).collect()
    assert [(r["priority"], r["channel"]) for r in out] == [("Medium", "Web-Form"), ("Critical", "Email"),
                                                           ("High", None)]
    assert sum(r[C.flag_name("cat", "priority")] + r[C.flag_name("cat", "channel")] for r in out) == 2


def test_title_case_and_strip(spark):
    df = one_col(spark, ["o'neil-smith", "ÉCOLE du 1st", " \tpadded\n", "   "])
    out = df.select(title_case("v").alias("t"), strip_to_null("v").alias("s")).collect()
    assert out[0]["t"] == "O'Neil-Smith"
    assert out[1]["t"] == "École Du 1St"
    assert out[2]["s"] == "padded"
    assert out[3]["s"] is None


def test_clipping_fences(spark):
    df = one_col(spark, [20.0, 30.0, 40.0, 50.0, 200.0, None], "customer_age", "double")
    fences = C.fit_fences(df, {"customer_age": (0.0, 120.0)})
    assert fences["customer_age"] == (0.0, 80.0)
    out = C.clip_outliers(df, fences).collect()
    assert [r["customer_age"] for r in out] == [20.0, 30.0, 40.0, 50.0, 80.0, None]
    assert sum(r[C.flag_name("clip", "customer_age")] for r in out) == 1


def test_keep_first_per_key(spark):
    df = spark.createDataFrame([(0, 1, 7), (0, 2, 7), (1, 0, 7), (0, 3, 8)],
                               "batch_no int, line_no bigint, ticket_id bigint")
    firsts = {r["ticket_id"]: (r["line_no"], r["later_copies"]) for r in C.first_line_per_key(df).collect()}
    assert firsts == {7: (1, 2), 8: (3, 0)}


def test_time_features(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2, 1)),
                                (dt.datetime(2024, 1, 6), None), (None, None)],
                               "ticket_created_date timestamp_ntz, ticket_resolved_date timestamp_ntz")
    f = FE.time_features()
    out = df.select(*[f[c].alias(c) for c in FE.TIME_COLUMNS]).collect()
    assert out[0]["resolution_days"] == 0 and out[0]["resolution_hours_calculated"] == 2.0
    assert out[0]["created_month"] == "January" and out[0]["created_day"] == "Monday"
    assert out[1]["weekend_ticket"] == "Yes" and out[2]["weekend_ticket"] == "No"


def test_bins(spark):
    df = one_col(spark, [0.0, 18.0, 18.5, 60.0, 120.0, None], "customer_age", "double")
    got = [r[0] for r in df.select(cut("customer_age", *FE.AGE_BINS)).collect()]
    assert got == [None, "Below 18", "18-25", "46-60", "60+", None]
    sat = one_col(spark, [0.0, 2.0, 5.0], "s", "double").select(cut("s", *FE.SATISFACTION_BINS, include_lowest=True))
    assert [r[0] for r in sat.collect()] == ["Poor", "Poor", "Excellent"]


def test_status_flags_on_nulls(spark):
    df = spark.createDataFrame([(None, None, None, None)],
                               "priority string, sla_breached string, status string, customer_satisfaction_score double")
    f = FE.status_flags()
    r = df.select(*[f[c].alias(c) for c in FE.STATUS_FLAG_COLUMNS]).first()
    assert (r["high_priority"], r["sla_status"], r["ticket_status"], r["resolution_efficiency"]) == (
        0, "Within SLA", "Pending", "Needs Improvement")


def test_text_normalisation_and_tokens(spark):
    df = one_col(spark, ["Can't PAY! http://x.io/a now", None, "naïve café_2 x"])
    out = df.select(normalize_text("v").alias("n"), word_tokens("v").alias("t")).collect()
    assert out[0]["n"] == "can t pay now"
    assert out[0]["t"] == ["can", "pay", "http", "io", "now"]
    assert out[1]["n"] is None and out[1]["t"] is None
    assert out[2]["t"] == ["naïve", "café_2"]


def test_stop_words_and_bigrams(spark):
    assert len(english_stop_words()) == 318
    df = spark.createDataFrame([(["the", "app", "is", "very", "slow", "today"],), ([],), (None,)], "t array<string>")
    kept = remove_stop_words("t", english_stop_words())
    out = df.select(kept.alias("k"), bigrams(kept).alias("b")).collect()
    assert out[0]["k"] == ["app", "slow", "today"]
    assert out[0]["b"] == ["app slow", "slow today"]
    assert out[1]["b"] == [] and out[2]["b"] is None
