"""Declared schemas of the seven source tables.

Every column the platform exports is text, kept exactly as exported: the three
kinds of missing value (real null, ``''`` and the text ``'NULL'``) are never
normalised on load, because several rules tell them apart.  Only
``certificates`` carries typed columns.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _text(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


CHANNELS = _text(
    "channel_id", "channel_number", "channel_name", "creator_id", "description",
    "duration", "creation_date", "has_instructor_notification",
    "is_published_to_catalog", "icon_href",
)

CONTENTS = _text(
    "content_id", "name", "origin_channel_id", "last_version_date",
    "publisher_username", "is_published",
)

ASSIGNMENTS = _text(
    "channel_id", "channel_external_id", "channel_name", "channel_type",
    "channel_categories", "master_course_external_id", "content_id", "content_name",
)

CATALOG_ENTRIES = _text("channel_id", "profile_ids")

USERS = _text("external_id", "username", "first_name", "last_name")

CERTIFICATES = T.StructType([
    T.StructField("certificate_id", T.LongType(), True),
    T.StructField("channel_id", T.StringType(), True),
    T.StructField("user_external_id", T.StringType(), True),
    T.StructField("issued_at", T.TimestampType(), True),
    T.StructField("loaded_at", T.TimestampType(), True),
])

SCOPE_LISTS = _text("list_name", "item_id", "label")

PUBLICATION_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType(), True),
    T.StructField("content_id", T.StringType(), True),
    T.StructField("is_published", T.StringType(), True),
    T.StructField("changed_at", T.TimestampType(), True),
])

# Table name -> declared schema, in the order reports list them.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "assignments": ASSIGNMENTS,
    "channels": CHANNELS,
    "catalog_entries": CATALOG_ENTRIES,
    "contents": CONTENTS,
    "users": USERS,
    "certificates": CERTIFICATES,
    "scope_lists": SCOPE_LISTS,
}

# Tables that only some analytics read.
HISTORY_SCHEMAS: dict[str, T.StructType] = {"publication_changes": PUBLICATION_CHANGES}
