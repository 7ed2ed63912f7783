"""Referential-integrity and data-quality findings over the source tables.

Every finding is an aggregate or an anti/outer join against the *distinct*
keys of the referenced table, so no key fans rows out.  Where a referencing
column is skewed (a welcome item in a tenth of all placements, a mandatory
course in a tenth of all certificates), the referencing side is grouped by its
value first: the partial aggregate collapses a hot value inside each task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curato.functions.text import (
    clean_html,
    duration_ok,
    equals_sentinel,
    is_missing,
    name_key,
    safe_date,
    strip_single_quotes,
    to_int,
    audience_profiles,
    audience_text,
    reformat_categories,
    full_name,
)
from curato.operators.joins import distinct_keys
from curato.operators.ranking import first_per_key
from curato.plans import datasets as D
from curato.plans.context import CatalogContext
from curato.sources.reader import CatalogSources
from curato.sources.schemas import SOURCE_SCHEMAS

# ---- column views of single tables ----


def clean_descriptions(channels: DataFrame) -> DataFrame:
    return channels.select("channel_id", clean_html("description").alias("description_clean"))


def trail_categories(assignments: DataFrame) -> DataFrame:
    pairs = assignments.select("channel_id", F.col("channel_categories").alias("categories_raw")).distinct()
    return pairs.withColumn("categories", reformat_categories("categories_raw"))


def course_audiences(catalog_entries: DataFrame) -> DataFrame:
    pairs = catalog_entries.select("channel_id", "profile_ids").distinct()
    pairs = pairs.withColumn("audience", audience_text("profile_ids"))
    return pairs.withColumn("profiles", audience_profiles("audience"))


def user_full_names(users: DataFrame) -> DataFrame:
    return users.select("external_id", "username", full_name("first_name", "last_name").alias("full_name"))


def channel_dates(channels: DataFrame) -> DataFrame:
    return channels.select("channel_id", safe_date("creation_date").alias("created_on"))


def content_version_dates(contents: DataFrame) -> DataFrame:
    return contents.select("content_id", safe_date("last_version_date").alias("last_version_on"))


def numeric_channel_ids(channels: DataFrame) -> DataFrame:
    return channels.select("channel_id", to_int("channel_number").alias("channel_number_int"),
                           to_int("creator_id").alias("creator_id_int"))


def description_pipe_counts(channels: DataFrame) -> DataFrame:
    d = F.col("description")
    removed = F.replace(d, F.lit("|"), F.lit(""))
    return channels.select("channel_id",
                           (F.length(F.rtrim(d)) - F.length(F.rtrim(removed))).alias("pipe_count"))


def content_editors(contents: DataFrame, users: DataFrame) -> DataFrame:
    """Publisher names looked up by external id and by username, and whether they agree."""
    names = users.select("external_id", "username", full_name("first_name", "last_name").alias("full_name"))
    by_id = names.select(F.col("external_id").alias("pub"), F.col("full_name").alias("name_by_id"))
    by_username = first_per_key(names, ["username"], ["external_id"], payload=["full_name"])
    by_username = by_username.select(F.col("username").alias("pub_u"),
                                     F.col("full_name").alias("name_by_username"))
    c = contents.select("content_id", "publisher_username")
    usable = F.col("publisher_username").isNotNull() & (F.col("publisher_username") != "")
    out = (c.join(by_id, usable & (c["publisher_username"] == by_id["pub"]), "left")
           .join(by_username, usable & (c["publisher_username"] == by_username["pub_u"]), "left"))
    agree = F.coalesce(F.col("name_by_id") == F.col("name_by_username"), F.lit(False))
    return out.select("content_id", "publisher_username", "name_by_id", "name_by_username",
                      agree.alias("agree"))


def duration_format_profile(channels: DataFrame) -> DataFrame:
    counts = channels.groupBy("duration").agg(F.count(F.lit(1)).alias("channels"))
    return counts.select("duration", "channels", duration_ok(F.col("duration")).alias("passes"))


# ---- dangling references ----


def dangling_assignments(src: CatalogSources) -> DataFrame:
    pairs = src.assignments.groupBy("channel_id", "content_id").agg(F.count(F.lit(1)).alias("rows"))
    ch = distinct_keys(src.channels, ["channel_id"]).withColumn("__ch", F.lit(True))
    ct = distinct_keys(src.contents, ["content_id"]).withColumn("__ct", F.lit(True))
    out = pairs.join(ch, "channel_id", "left").join(ct, "content_id", "left")
    out = out.select("channel_id", "content_id",
                     F.col("__ch").isNull().alias("missing_channel"),
                     F.col("__ct").isNull().alias("missing_content"), "rows")
    return out.where(F.col("missing_channel") | F.col("missing_content"))


def _dangling_count(name: str, referencing: DataFrame, col: str,
                    referenced: DataFrame, ref_col: str) -> DataFrame:
    vals = referencing.where(F.col(col).isNotNull() & (F.col(col) != "")) \
        .groupBy(F.col(col).alias("__v")).agg(F.count(F.lit(1)).alias("__n"))
    keys = distinct_keys(referenced, [ref_col]).select(F.col(ref_col).alias("__k"))
    joined = vals.join(keys, vals["__v"] == keys["__k"], "left")
    return joined.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("references"),
        F.coalesce(F.sum(F.when(F.col("__k").isNull(), F.col("__n"))), F.lit(0)).cast("long")
        .alias("dangling"),
    ).select(F.lit(name).alias("relationship"), "references", "dangling")


# Relationships between the catalog tables: (referencing table, column, referenced table, column).
RELATIONSHIPS = [
    ("assignments", "channel_id", "channels", "channel_id"),
    ("assignments", "content_id", "contents", "content_id"),
    ("contents", "origin_channel_id", "channels", "channel_id"),
    ("catalog_entries", "channel_id", "channels", "channel_id"),
    ("certificates", "channel_id", "channels", "channel_id"),
    ("certificates", "user_external_id", "users", "external_id"),
    ("channels", "creator_id", "users", "external_id"),
    ("contents", "publisher_username", "users", "username"),
]


def referential_integrity_summary(src: CatalogSources) -> DataFrame:
    frames = src.as_dict()
    parts = [
        _dangling_count(f"{t}.{c} → {rt}.{rc}", frames[t], c, frames[rt], rc)
        for t, c, rt, rc in RELATIONSHIPS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_assignment_rows(assignments: DataFrame) -> DataFrame:
    cols = D.ASSIGNMENT_COLUMNS
    return assignments.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def channel_name_drift(assignments: DataFrame, channels: DataFrame) -> DataFrame:
    names = assignments.select("channel_id", F.col("channel_name").alias("assignment_name")).distinct()
    v = channels.select("channel_id", F.col("channel_name").alias("channel_record_name"))
    out = names.join(v, "channel_id", "inner").where(
        ~F.col("assignment_name").eqNullSafe(F.col("channel_record_name")))
    quotes_only = F.coalesce(
        strip_single_quotes("assignment_name") == strip_single_quotes("channel_record_name"), F.lit(False))
    return out.select("channel_id", "assignment_name", "channel_record_name", quotes_only.alias("quotes_only"))


def catalog_fanout(channels: DataFrame, catalog_entries: DataFrame) -> DataFrame:
    per = catalog_entries.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("catalog_rows"), F.count_distinct("profile_ids").alias("distinct_lists"))
    ids = distinct_keys(channels, ["channel_id"])
    out = ids.join(per, "channel_id", "left").select(
        "channel_id",
        F.coalesce("catalog_rows", F.lit(0)).cast("long").alias("catalog_rows"),
        F.coalesce("distinct_lists", F.lit(0)).cast("long").alias("distinct_lists"))
    return out.where(F.col("catalog_rows") != 1)


def classes_per_master(assignments: DataFrame, channels: DataFrame) -> DataFrame:
    classes = assignments.where(~is_missing("master_course_external_id")) \
        .select("master_course_external_id", "channel_id").distinct()
    per = classes.groupBy("master_course_external_id").agg(F.count(F.lit(1)).alias("classes"))
    numbers = distinct_keys(channels.select(F.rtrim("channel_number").alias("__num")), ["__num"]) \
        .withColumn("__found", F.lit(True))
    out = per.join(numbers, F.rtrim(per["master_course_external_id"]) == numbers["__num"], "left")
    return out.select("master_course_external_id", "classes",
                      F.coalesce("__found", F.lit(False)).alias("master_found"))


def orphan_contents(contents: DataFrame, channels: DataFrame) -> DataFrame:
    ids = distinct_keys(channels, ["channel_id"]).withColumnRenamed("channel_id", "origin_channel_id")
    return contents.join(ids, "origin_channel_id", "left_anti").select("content_id", "name", "origin_channel_id")


def unknown_creators(channels: DataFrame, users: DataFrame) -> DataFrame:
    ids = distinct_keys(users, ["external_id"]).withColumnRenamed("external_id", "creator_id")
    c = channels.where(F.col("creator_id").isNotNull() & ~equals_sentinel("creator_id", ""))
    return c.join(ids, "creator_id", "left_anti").select("channel_id", "creator_id")


def orphan_audience_channels(ctx: CatalogContext) -> DataFrame:
    e = ctx.sources.catalog_entries.select("channel_id", "profile_ids").distinct()
    return e.where(F.col("profile_ids").ilike(ctx.scope.orphan_audience_pattern))


def duplicate_name_groups(ctx: CatalogContext) -> DataFrame:
    p = D.course_profiles(ctx).select("channel_id", name_key("channel_name").alias("name_key"))
    p = p.where(F.col("name_key").isNotNull()).distinct()
    groups = p.groupBy("name_key").agg(
        F.count_distinct("channel_id").alias("courses"),
        F.array_sort(F.collect_set("channel_id")).alias("channel_ids"))
    return groups.where(F.col("courses") >= 2)


# ---- ingest profiles ----


def source_ingest(src: CatalogSources) -> DataFrame:
    """Rows, distinct keys, repeated rows and null keys of every source table."""
    parts = []
    for name, df in src.as_dict().items():
        key = df.columns[0]
        # One grouping by the row's digest yields every figure: its group count is
        # the number of distinct rows, its summed sizes the row count.  Digests
        # spare the shuffle of long descriptions; JSON keeps '', 'NULL' and null apart.
        values = [F.unix_micros(c).alias(c) if kind == "timestamp" else F.col(c) for c, kind in df.dtypes]
        digest = F.sha2(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}), 256)
        groups = df.groupBy(key, digest.alias("__row")).agg(F.count(F.lit(1)).alias("__n"))
        parts.append(groups.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("row_count"),
            F.count_distinct(F.col(key)).alias("distinct_keys"),
            (F.coalesce(F.sum("__n"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("__n"))), F.lit(0)).cast("long")
            .alias("null_keys")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_value_profile(src: CatalogSources) -> DataFrame:
    """The three kinds of missing value, and padded values, in every text column."""
    parts = []
    for name, df in src.as_dict().items():
        text_cols = [f.name for f in SOURCE_SCHEMAS[name].fields if isinstance(f.dataType, T.StringType)]
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for c in text_cols:
            x = F.col(c)
            aggs += [
                F.count(F.when(x.isNull(), 1)).alias(f"{c}__null"),
                F.count(F.when(F.rtrim(x) == "", 1)).alias(f"{c}__empty"),
                F.count(F.when(F.rtrim(x) == "NULL", 1)).alias(f"{c}__nulltext"),
                F.count(F.when(F.startswith(x, F.lit(" ")) | F.endswith(x, F.lit(" ")), 1)).alias(f"{c}__pad"),
            ]
        wide = df.agg(*aggs)
        stack = ", ".join(
            f"'{c}', `{c}__null`, `{c}__empty`, `{c}__nulltext`, `{c}__pad`" for c in text_cols)
        long = wide.selectExpr(
            f"'{name}' AS table_name", "__rows AS rows",
            f"stack({len(text_cols)}, {stack}) AS (column_name, null_count, empty_count, "
            "null_text_count, padded_count)")
        parts.append(long.select("table_name", "column_name", "rows", "null_count", "empty_count",
                                 "null_text_count", "padded_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def class_item_differences(assignments: DataFrame) -> DataFrame:
    """Per class and master course: items that the class lacks, and those it has beyond its master.

    Both lists are null when the master has no rows.
    """
    master_id = F.rtrim("master_course_external_id")
    classes = assignments.select("channel_id", master_id.alias("master_id")) \
        .where(~F.col("master_id").isin("", "NULL")).distinct()
    number = F.rtrim(F.replace("channel_external_id", F.lit("'"), F.lit("")))
    of_master = assignments.select(number.alias("master_id"), "content_id").distinct().join(classes, "master_id")
    of_class = assignments.select("channel_id", "content_id").distinct().join(classes, "channel_id")
    items = of_master.withColumn("source", F.lit("master")).unionByName(of_class.withColumn("source", F.lit("class"))) \
        .groupBy("channel_id", "master_id", "content_id").agg(
            F.bool_or(F.col("source") == "master").alias("in_master"), F.bool_or(F.col("source") == "class").alias("in_class"))
    lists = [F.array_sort(F.collect_list(F.when(~F.col(lacks), F.col("content_id")))).alias(name)
             for name, lacks in (("missing", "in_class"), ("extra", "in_master"))]
    found = items.groupBy("channel_id", "master_id").agg(*lists, F.bool_or("in_master").alias("known"))
    return found.select("channel_id", "master_id", *[F.when(F.col("known"), F.col(c)).alias(c) for c in ("missing", "extra")])
