"""Model preparation: column roles, reproducible splits, imputation, scaling and
categorical encodings. Fitted state (medians, modes, means, levels) is a small
set of values per column, computed in one aggregate and applied as literals or
through a size-checked broadcast join."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from caseflow.functions.values import hash_cutoff, split_hash
from caseflow.rules import IDENTIFIER_FIELDS, POST_RESOLUTION_FIELDS

TEXT_CANDIDATES = ("clean_text", "issue_description", "ticket_description", "description", "text",
                   "ticket_text")
CATEGORY_CANDIDATES = ("category", "ticket_type", "Category")
PRIORITY_CANDIDATES = ("priority", "ticket_priority", "Priority")

# Largest side table that is broadcast; a bigger one is joined with a shuffle.
BROADCAST_ROW_LIMIT = 1_000_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join, broadcasting `small` only when its row count is within `max_rows`."""
    if small.count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on=on, how=how)


def exclude_leaky_columns(df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Drop columns known only after resolution and identifying columns."""
    return df.drop(*POST_RESOLUTION_FIELDS, *IDENTIFIER_FIELDS, *extra)


def pick_role(columns: Sequence[str], candidates: Sequence[str], role: str) -> str:
    for c in candidates:
        if c in columns:
            return c
    raise ValueError(f"no column for the {role} role; tried {', '.join(candidates)}")


def project_roles(df: DataFrame, key: str = "ticket_id", others: Sequence[str] = ()) -> DataFrame:
    """key, text, category, priority from the first present candidate of each role, then the `others`."""
    cols = df.columns
    text = pick_role(cols, TEXT_CANDIDATES, "text")
    category = pick_role(cols, CATEGORY_CANDIDATES, "category")
    priority = pick_role(cols, PRIORITY_CANDIDATES, "priority")
    return df.select(F.col(key), F.col(text).alias("text"), F.col(category).alias("category"),
                     F.col(priority).alias("priority"), *others)


def labelled_rows(roles: DataFrame, targets: Sequence[str] = ("category", "priority"),
                  key: str = "ticket_id") -> DataFrame:
    """(key, target, text, label) for rows with both text and that target's label."""
    parts = [
        roles.filter(F.col("text").isNotNull() & F.col(t).isNotNull())
        .select(F.col(key), F.lit(t).alias("target"), F.col("text"), F.col(t).alias("label"))
        for t in targets
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- splits ------------------------------------------------------------------------

def hash_split(df: DataFrame, key: str = "ticket_id", seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Adds is_test from a hash of the seed and key: reproducible, independent of
    partitioning and row order, no shuffle."""
    return df.withColumn("is_test", split_hash(key, seed) < F.lit(hash_cutoff(test_fraction)))


def stratified_split(df: DataFrame, label: str = "label", key: str = "ticket_id", seed: int = 42,
                     test_fraction: float = 0.2, bucket_bits: int = 20,
                     partition_cols: Sequence[str] = ()) -> DataFrame:
    """Adds is_test: within each class (and `partition_cols`), rows ranked by
    (hash, key); the first round(test_fraction * n) are test.

    No class is ever gathered on one task: a histogram of hash buckets per class
    (2^bucket_bits buckets, partially aggregated) locates the bucket holding
    each class's cut-off; rows in earlier buckets are test, later ones training,
    and only the rows of that single cut bucket are ranked with a window."""
    groups = [*partition_cols, label]
    shift = 32 - bucket_bits
    hashed = df.withColumn("_h", split_hash(key, seed)).withColumn("_b", F.shiftright(F.col("_h"), shift))
    hist = hashed.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*groups).orderBy("_b")
    cum = (
        hist.withColumn("_cum", F.sum("_n").over(w))
        .withColumn("_total", F.sum("_n").over(Window.partitionBy(*groups)))
        .withColumn("_k", F.round(F.col("_total") * F.lit(test_fraction)).cast("long"))
    )
    cuts = (
        cum.filter((F.col("_cum") - F.col("_n") < F.col("_k")) & (F.col("_k") <= F.col("_cum")))
        .select(*groups, F.col("_b").alias("_cut"), (F.col("_k") - (F.col("_cum") - F.col("_n"))).alias("_rem"))
    )
    cuts_b = cuts.select(*[F.col(g).alias(f"_c_{g}") for g in groups], "_cut", "_rem")
    cond = None
    for g in groups:
        c = hashed[g].eqNullSafe(cuts_b[f"_c_{g}"])
        cond = c if cond is None else cond & c
    if cuts_b.count() <= BROADCAST_ROW_LIMIT:
        cuts_b = F.broadcast(cuts_b)
    joined = hashed.join(cuts_b, cond, "left").drop(*[f"_c_{g}" for g in groups])
    outside = joined.filter(F.col("_cut").isNull() | (F.col("_b") != F.col("_cut"))).withColumn(
        "is_test", F.coalesce(F.col("_b") < F.col("_cut"), F.lit(False)))
    inside = joined.filter(F.col("_b") == F.col("_cut"))
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy("_h", key))
    inside = inside.withColumn("is_test", rank <= F.col("_rem"))
    return outside.unionByName(inside).drop("_h", "_b", "_cut", "_rem")


# --- numeric ----------------------------------------------------------------------

def fit_medians(train: DataFrame, columns: Iterable[str]) -> dict:
    """Exact median of each column's non-null training values (mean of the two
    middle values for an even count)."""
    columns = list(columns)
    row = train.agg(*[F.percentile(F.col(c), 0.5).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def fill_values(df: DataFrame, values: dict) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items() if v is not None})


def fit_scaler(train: DataFrame, columns: Iterable[str]) -> dict:
    """Training mean and population deviation (a zero deviation scales by 1)."""
    columns = list(columns)
    row = train.agg(*[F.avg(c).alias(f"m_{c}") for c in columns],
                    *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"] if row[f"s_{c}"] else 1.0) for c in columns}


def apply_scaler(df: DataFrame, params: dict) -> DataFrame:
    return df.withColumns({
        c: (F.col(c) - F.lit(m)) / F.lit(s) if m is not None else F.col(c) for c, (m, s) in params.items()
    })


# --- categorical ------------------------------------------------------------------

def fit_modes(train: DataFrame, columns: Iterable[str]) -> dict:
    """Most frequent non-null training value per column, ties to the smallest."""
    columns = list(columns)
    row = train.agg(*[F.mode(F.col(c), True).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def unpivot_columns(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """(key, column_name, value) with one row per key and column."""
    return df.select(F.col(key), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("_kv")).select(key, "_kv.column_name", "_kv.value")


def fit_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, level, level_index, level_count): distinct non-null values of
    each column in binary string order, indexed from 0."""
    long = unpivot_columns(df.withColumn("_k", F.lit(0)), "_k", columns).filter(F.col("value").isNotNull())
    levels = long.select("column_name", F.col("value").alias("level")).distinct()
    w = Window.partitionBy("column_name").orderBy("level")
    return levels.select(
        "column_name", "level",
        (F.row_number().over(w) - 1).cast("int").alias("level_index"),
        F.count(F.lit(1)).over(Window.partitionBy("column_name")).cast("int").alias("level_count"),
    )


def one_hot_long(df: DataFrame, key: str, columns: Sequence[str], levels: DataFrame) -> DataFrame:
    """(key, column_name, level_count, level_index): the value's position among
    the fitted levels, NULL for a NULL or unseen value."""
    counts = levels.select("column_name", "level_count").distinct()
    long = unpivot_columns(df, key, columns)
    idx = levels.select("column_name", F.col("level").alias("value"), "level_index")
    out = join_small(long, idx, on=["column_name", "value"], how="left")
    out = join_small(out, counts, on="column_name", how="left")
    return out.select(key, "column_name", F.coalesce(F.col("level_count"), F.lit(0)).cast("int")
                      .alias("level_count"), "level_index")


def dummy_long(df: DataFrame, key: str, columns: Sequence[str], levels: DataFrame) -> DataFrame:
    """(key, column_name, dummy_level): the value when it is a level other than
    the first sorted one, else NULL."""
    firsts = levels.filter(F.col("level_index") == 0).select("column_name", F.col("level").alias("_first"))
    long = join_small(unpivot_columns(df, key, columns), firsts, on="column_name", how="left")
    return long.select(key, "column_name",
                       F.when(F.col("value") != F.col("_first"), F.col("value")).alias("dummy_level"))


def low_cardinality(df: DataFrame, columns: Sequence[str], limit: int = 100) -> DataFrame:
    """(column_name, kind, distinct_values, selected): numeric columns always
    selected, text columns when they have fewer than `limit` distinct values.

    Distinct values are counted as pairs of column and value, so only these are shuffled."""
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)}
    # Adding zero makes -0.0 and 0.0 one text.
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    pairs = df.select(F.explode(F.array(*[F.struct(F.lit(i).alias("at"), (
        F.col(c) + F.lit(0.0) if c in floating else F.col(c)).cast("string").alias("value")) for i, c in enumerate(columns)])).alias("pair"))
    distinct = pairs.select("pair.*").where("value IS NOT NULL").distinct()
    found = {row["at"]: row["count"] for row in distinct.groupBy("at").count().collect()}
    spark = df.sparkSession
    rows = [(c, "numeric" if c in numeric else "categorical", found.get(i, 0),
             c in numeric or found.get(i, 0) < limit) for i, c in enumerate(columns)]
    return spark.createDataFrame(rows, "column_name string, kind string, distinct_values bigint, selected boolean")


def encode_labels(labelled: DataFrame) -> DataFrame:
    """(target, label, code): labels of each target in binary string order, 0-based."""
    distinct = labelled.select("target", "label").distinct()
    w = Window.partitionBy("target").orderBy("label")
    return distinct.select("target", "label", (F.row_number().over(w) - 1).cast("int").alias("code"))
