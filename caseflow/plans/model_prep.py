"""Model-preparation jobs over cleaned tickets: leak-free columns, role
projection, labelled rows, splits, imputation, scaling, encodings and label
codes. The `*_SQL` constants state the same results in DuckDB SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators import prep as P
from caseflow.plans.clean_sql import CLEAN_TICKETS_SQL
from caseflow.plans.cleaning import cleaned_tickets
from caseflow.rules import CATEGORICAL_FEATURES, IDENTIFIER_FIELDS, MEASURE_FIELDS, POST_RESOLUTION_FIELDS, TICKET_FIELDS

_WITH = f"WITH cleaned AS ({CLEAN_TICKETS_SQL})"
SQL_HASH = "CAST(('0x' || substr(md5('42:' || CAST(ticket_id AS VARCHAR)), 1, 8)) AS UBIGINT)"
SQL_IS_TEST = f"({SQL_HASH} < 0.2 * 4294967296.0)"
_KEPT = [f for f in TICKET_FIELDS if f not in POST_RESOLUTION_FIELDS and f not in IDENTIFIER_FIELDS]


def exclude_leaky_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned tickets without post-resolution and identifying columns."""
    return P.exclude_leaky_columns(cleaned_tickets(spark, tables_dir))


EXCLUDE_LEAKY_COLUMNS_SQL = f"{_WITH} SELECT {', '.join(_KEPT)} FROM cleaned"


def project_model_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ticket_id, text, category and priority chosen from candidate columns."""
    return P.project_roles(cleaned_tickets(spark, tables_dir))


PROJECT_MODEL_ROLES_SQL = (
    f"{_WITH} SELECT ticket_id, issue_description AS text, category, priority FROM cleaned")


def labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.labelled_rows(P.project_roles(cleaned_tickets(spark, tables_dir)))


def drop_unlabeled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target, tickets with both description text and that target's label."""
    return labelled(spark, tables_dir)


_LABELLED_SQL = """
SELECT ticket_id, 'category' AS target, issue_description AS text, category AS label FROM cleaned
WHERE issue_description IS NOT NULL AND category IS NOT NULL
UNION ALL
SELECT ticket_id, 'priority' AS target, issue_description AS text, priority AS label FROM cleaned
WHERE issue_description IS NOT NULL AND priority IS NOT NULL
"""
DROP_UNLABELED_ROWS_SQL = f"{_WITH} {_LABELLED_SQL}"


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """80/20 split of cleaned tickets by a seeded hash of the id."""
    return P.hash_split(cleaned_tickets(spark, tables_dir).select("ticket_id"))


SPLIT_TRAIN_TEST_SQL = f"{_WITH} SELECT ticket_id, {SQL_IS_TEST} AS is_test FROM cleaned"


def stratified_split(spark: SparkSession, tables_dir: str, target: str = "category") -> DataFrame:
    """80/20 split of one target's labelled tickets, each class keeping its share."""
    rows = labelled(spark, tables_dir).filter(F.col("target") == target)
    return P.stratified_split(rows).select("ticket_id", "label", "is_test")


STRATIFIED_SPLIT_SQL = f"""{_WITH}, l AS ({_LABELLED_SQL})
SELECT ticket_id, label,
  row_number() OVER (PARTITION BY label ORDER BY {SQL_HASH}, ticket_id)
    <= round(0.2 * count(*) OVER (PARTITION BY label)) AS is_test
FROM l WHERE target = 'category'
"""


def select_low_cardinality_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate metadata columns with kind, distinct count and selection."""
    df = P.exclude_leaky_columns(cleaned_tickets(spark, tables_dir))
    candidates = [c for c in df.columns if c not in ("issue_description", "category", "priority")]
    return P.low_cardinality(df, candidates)


_CANDIDATES = [c for c in _KEPT if c not in ("issue_description", "category", "priority")]
SELECT_LOW_CARDINALITY_FEATURES_SQL = f"{_WITH} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{'numeric' if c in MEASURE_FIELDS else 'categorical'}' AS kind, "
    f"count(DISTINCT {c}) AS distinct_values, "
    f"{'true' if c in MEASURE_FIELDS else f'count(DISTINCT {c}) < 100'} AS selected FROM cleaned"
    for c in _CANDIDATES)


def encode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer codes per target's labels in sorted order."""
    return P.encode_labels(labelled(spark, tables_dir))


ENCODE_LABELS_SQL = f"""{_WITH}, l AS ({_LABELLED_SQL})
SELECT target, label, CAST(row_number() OVER (PARTITION BY target ORDER BY label) - 1 AS INTEGER)
  AS code FROM (SELECT DISTINCT target, label FROM l)
"""


def _with_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.hash_split(cleaned_tickets(spark, tables_dir))


def impute_numeric_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures with nulls replaced by training medians."""
    df = _with_split(spark, tables_dir)
    medians = P.fit_medians(df.filter(~F.col("is_test")), MEASURE_FIELDS)
    return P.fill_values(df, medians).select("ticket_id", *MEASURE_FIELDS)


_SPLIT_CTE = f"{_WITH}, sp AS (SELECT *, {SQL_IS_TEST} AS is_test FROM cleaned)"
_MEDIANS = ", ".join(f"quantile_cont({c}, 0.5) FILTER (WHERE NOT is_test) AS m_{c}" for c in MEASURE_FIELDS)
IMPUTE_NUMERIC_MEDIAN_SQL = (
    f"{_SPLIT_CTE}, md AS (SELECT {_MEDIANS} FROM sp) SELECT ticket_id, "
    + ", ".join(f"coalesce({c}, m_{c}) AS {c}" for c in MEASURE_FIELDS) + " FROM sp, md")


def impute_categorical_mode(spark: SparkSession, tables_dir: str, strategy: str = "most_frequent") -> DataFrame:
    """Categorical features with nulls replaced by the training mode (or the
    constant `missing`)."""
    df = _with_split(spark, tables_dir)
    cols = list(CATEGORICAL_FEATURES)
    if strategy == "constant":
        values = {c: "missing" for c in cols}
    else:
        values = P.fit_modes(df.filter(~F.col("is_test")), cols)
    return P.fill_values(df, values).select("ticket_id", *cols)


def _sql_mode(c: str) -> str:
    return (f"(SELECT {c} FROM sp WHERE NOT is_test AND {c} IS NOT NULL GROUP BY {c} "
            f"ORDER BY count(*) DESC, {c} LIMIT 1)")


IMPUTE_CATEGORICAL_MODE_SQL = (
    f"{_SPLIT_CTE} SELECT ticket_id, "
    + ", ".join(f"coalesce({c}, {_sql_mode(c)}) AS {c}" for c in CATEGORICAL_FEATURES) + " FROM sp")


def scale_numeric_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median-imputed measures standardised with training mean and population
    deviation."""
    df = _with_split(spark, tables_dir)
    train = df.filter(~F.col("is_test"))
    imputed = P.fill_values(df, P.fit_medians(train, MEASURE_FIELDS))
    params = P.fit_scaler(imputed.filter(~F.col("is_test")), MEASURE_FIELDS)
    return P.apply_scaler(imputed, params).select("ticket_id", *MEASURE_FIELDS)


SCALE_NUMERIC_FEATURES_SQL = (
    f"{_SPLIT_CTE}, md AS (SELECT {_MEDIANS} FROM sp), im AS (SELECT ticket_id, is_test, "
    + ", ".join(f"coalesce({c}, m_{c}) AS {c}" for c in MEASURE_FIELDS) + " FROM sp, md), "
    + "st AS (SELECT " + ", ".join(
        f"avg({c}) FILTER (WHERE NOT is_test) AS a_{c}, "
        f"coalesce(nullif(stddev_pop({c}) FILTER (WHERE NOT is_test), 0), 1) AS s_{c}"
        for c in MEASURE_FIELDS) + " FROM im) SELECT ticket_id, "
    + ", ".join(f"({c} - a_{c}) / s_{c} AS {c}" for c in MEASURE_FIELDS) + " FROM im, st")


def one_hot_encode_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form one-hot positions of mode-imputed categorical features against
    training levels."""
    df = _with_split(spark, tables_dir)
    cols = list(CATEGORICAL_FEATURES)
    imputed = P.fill_values(df, P.fit_modes(df.filter(~F.col("is_test")), cols))
    levels = P.fit_levels(imputed.filter(~F.col("is_test")), cols)
    return P.one_hot_long(imputed, "ticket_id", cols, levels)


def _sql_unpivot(src: str, cols) -> str:
    return " UNION ALL ".join(
        f"SELECT ticket_id, is_test, '{c}' AS column_name, {c} AS value FROM {src}" for c in cols)


ONE_HOT_ENCODE_CATEGORIES_SQL = (
    f"{_SPLIT_CTE}, im AS (SELECT ticket_id, is_test, "
    + ", ".join(f"coalesce({c}, {_sql_mode(c)}) AS {c}" for c in CATEGORICAL_FEATURES) + " FROM sp), "
    + f"lg AS ({_sql_unpivot('im', CATEGORICAL_FEATURES)}), "
    + """lv AS (SELECT column_name, value,
            CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS idx
          FROM (SELECT DISTINCT column_name, value FROM lg WHERE NOT is_test AND value IS NOT NULL)),
    lc AS (SELECT column_name, CAST(count(*) AS INTEGER) AS level_count FROM lv GROUP BY column_name)
    SELECT lg.ticket_id, lg.column_name, CAST(coalesce(lc.level_count, 0) AS INTEGER) AS level_count,
      lv.idx AS level_index
    FROM lg LEFT JOIN lv ON lg.column_name = lv.column_name AND lg.value = lv.value
    LEFT JOIN lc ON lg.column_name = lc.column_name""")


def dummy_code_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form dummy codes of categorical features over the whole table,
    first sorted level dropped."""
    df = cleaned_tickets(spark, tables_dir)
    cols = list(CATEGORICAL_FEATURES)
    levels = P.fit_levels(df, cols)
    return P.dummy_long(df, "ticket_id", cols, levels)


DUMMY_CODE_CATEGORIES_SQL = (
    f"{_WITH}, sp AS (SELECT *, false AS is_test FROM cleaned), lg AS ({_sql_unpivot('sp', CATEGORICAL_FEATURES)}), "
    + """fl AS (SELECT column_name, min(value) AS first_level FROM lg GROUP BY column_name)
    SELECT ticket_id, lg.column_name, CASE WHEN value <> first_level THEN value END AS dummy_level
    FROM lg LEFT JOIN fl ON lg.column_name = fl.column_name""")

