"""Reference SQL of the queries, for DuckDB over the source tables.

Each constant is a standalone statement over views named after the source
tables (``assignments``, ``channels``, ...).  The statements restate what each
query returns in plain SQL, written apart from the DataFrame plans, and the
tests compare the two.  Shared pieces are common table expressions.

DuckDB notes: ``trim``/``rtrim`` with ``' '`` strip spaces only, string order
is binary, and ``try_strptime`` with a strict pattern guard mirrors the date
rule.
"""

from __future__ import annotations


def _safe_date(x: str) -> str:
    head = f"left({x}, 10)"
    parsed = f"try_strptime({head}, '%Y-%m-%d')"
    return (f"(CASE WHEN regexp_full_match({head}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND year({parsed}) >= 1753 THEN CAST({parsed} AS DATE) END)")


def _to_int(x: str) -> str:
    t = f"trim({x}, ' ')"
    return (f"(CASE WHEN {x} IS NULL THEN NULL WHEN {t} = '' THEN 0 "
            f"WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN try_cast({t} AS INTEGER) END)")


def _name(first: str, last: str) -> str:
    return f"(coalesce({first}, '') || ' ' || coalesce({last}, ''))"


def _html(x: str) -> str:
    out = x
    for old, new in (("<p>", ""), ("</p>", ""), ("&gt;", ">"), ("&nbsp;", " "),
                     ("<div>", ""), ("</div>", ""), ("<br>", "")):
        out = f"replace({out}, '{old}', '{new}')"
    return out


def _unquote(x: str) -> str:
    return f"replace({x}, '''', '')"


TEAM = "(SELECT rtrim(item_id, ' ') FROM scope_lists WHERE list_name = 'team_ids')"
ORPHAN_PATTERN = "(SELECT item_id FROM scope_lists WHERE list_name = 'orphan_audience_pattern')"
ASSESSMENT_WS = "(SELECT item_id FROM scope_lists WHERE list_name = 'assessment_workspaces')"
LIBRARY_WS = "(SELECT item_id FROM scope_lists WHERE list_name = 'library_workspaces')"
TEMPLATES = "(SELECT item_id FROM scope_lists WHERE list_name = 'template_survey_ids')"
AS_OF = "DATE '2026-12-01'"

SCOPED_COURSE_ROWS_CTE = f"""
scoped_course_rows AS (
  SELECT a.channel_id, a.channel_external_id, a.channel_name, a.channel_type, a.channel_categories,
         a.master_course_external_id, a.content_id, a.content_name, v.creator_id, e.profile_ids
  FROM assignments a
  JOIN channels v ON v.channel_id = a.channel_id
  LEFT JOIN catalog_entries e ON e.channel_id = a.channel_id
  WHERE rtrim(a.master_course_external_id, ' ') = 'NULL'
    AND NOT starts_with(lower({_unquote('a.channel_name')}), 'tr ')
    AND (rtrim(v.creator_id, ' ') IN {TEAM}
         OR (rtrim(v.creator_id, ' ') = '' AND e.profile_ids ILIKE {ORPHAN_PATTERN}))
)"""

SCOPED_TRAIL_ROWS_CTE = f"""
scoped_trail_rows AS (
  SELECT a.*, v.creator_id
  FROM assignments a
  JOIN channels v ON v.channel_id = a.channel_id
  WHERE rtrim(a.master_course_external_id, ' ') = 'NULL'
    AND starts_with(lower({_unquote('a.channel_name')}), 'tr ')
    AND (rtrim(v.creator_id, ' ') IN {TEAM} OR rtrim(v.creator_id, ' ') = '')
)"""

SCOPED_TRAILS_CTE = f"""
scoped_trails AS (
  SELECT channel_id, {_unquote('channel_external_id')} AS channel_external_id,
         {_unquote('channel_name')} AS channel_name, content_id,
         {_unquote('content_name')} AS content_name, creator_id
  FROM scoped_trail_rows
)"""

ASSESSMENT_ITEMS_CTE = f"""
assessment_items AS (
  SELECT content_id, replace(name, '"', '') AS assessment_name
  FROM contents
  WHERE origin_channel_id IN {ASSESSMENT_WS}
    AND contains(lower(replace(name, '"', '')), 'avalia')
)"""

COURSE_ASSESSMENTS_CTE = f"""
course_assessments AS (
  SELECT q.content_id, {_unquote('c.channel_external_id')} AS channel_external_id
  FROM assessment_items q LEFT JOIN scoped_course_rows c ON c.content_id = q.content_id
)"""

TEACHING_CONTENTS_CTE = f"""
teaching_contents AS (
  SELECT content_id, {_unquote('channel_name')} AS channel_name,
         {_unquote('content_name')} AS content_name,
         {_unquote('channel_external_id')} AS channel_external_id
  FROM scoped_course_rows
  WHERE {_unquote('channel_external_id')} IN
        (SELECT channel_external_id FROM course_assessments WHERE channel_external_id IS NOT NULL)
    AND NOT contains(lower({_unquote('content_name')}), 'avalia')
    AND NOT contains(lower({_unquote('content_name')}), 'treinômetro')
)"""

COURSE_SURVEYS_CTE = f"""
course_surveys AS (
  SELECT content_id, {_unquote('content_name')} AS content_name, channel_id
  FROM assignments
  WHERE starts_with(lower({_unquote('content_name')}), 'treinômetro')
)"""

LIBRARY_PLACEMENTS_CTE = f"""
library_placements AS (
  SELECT c.content_id, a.channel_id, a.channel_name, c.is_published, c.publisher_username,
         c.last_version_date
  FROM contents c LEFT JOIN assignments a ON a.content_id = c.content_id
  WHERE c.origin_channel_id IN {LIBRARY_WS}
)"""

COURSE_PROFILES_CTE = f"""
course_profiles AS (
  SELECT channel_id, created_on, channel_external_id, channel_type, channel_name, description,
         duration, has_instructor_notification, audience, creator_id, creator_name,
         is_published_to_catalog, icon_href
  FROM (
    SELECT r.channel_id, {_safe_date('v.creation_date')} AS created_on, r.channel_external_id,
           r.channel_type, {_unquote('r.channel_name')} AS channel_name, v.description, v.duration,
           v.has_instructor_notification,
           replace({_unquote('r.profile_ids')}, ';', ', ') AS audience,
           v.creator_id, {_name('u.first_name', 'u.last_name')} AS creator_name,
           v.is_published_to_catalog, v.icon_href,
           row_number() OVER (PARTITION BY r.channel_id ORDER BY
             r.content_id ASC NULLS FIRST,
             replace({_unquote('r.profile_ids')}, ';', ', ') ASC NULLS FIRST,
             r.channel_external_id ASC NULLS FIRST, r.channel_name ASC NULLS FIRST,
             r.channel_type ASC NULLS FIRST, r.channel_categories ASC NULLS FIRST,
             r.master_course_external_id ASC NULLS FIRST, r.content_name ASC NULLS FIRST) AS rn
    FROM scoped_course_rows r
    JOIN channels v ON v.channel_id = r.channel_id
    LEFT JOIN users u ON u.external_id = v.creator_id
  ) WHERE rn = 1
)"""

CONTENT_REUSE_CTE = """
content_reuse AS (
  SELECT l.content_id, l.channel_id, p.channel_name AS course_name,
         CAST(row_number() OVER (PARTITION BY l.content_id ORDER BY l.channel_id DESC) AS INTEGER)
           AS reuse_rank
  FROM library_placements l JOIN course_profiles p ON p.channel_id = l.channel_id
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


COURSES_BASE = (SCOPED_COURSE_ROWS_CTE,)
PROFILES_BASE = (SCOPED_COURSE_ROWS_CTE, COURSE_PROFILES_CTE)
PLACEMENT_BASE = (SCOPED_COURSE_ROWS_CTE, COURSE_PROFILES_CTE, LIBRARY_PLACEMENTS_CTE)

SCOPED_COURSES_SQL = _with(*COURSES_BASE) + """
SELECT channel_id, channel_external_id, channel_name, content_id, content_name, creator_id, profile_ids
FROM scoped_course_rows"""

SCOPED_TRAILS_SQL = _with(SCOPED_TRAIL_ROWS_CTE, SCOPED_TRAILS_CTE) + "SELECT * FROM scoped_trails"

ASSESSMENT_ITEMS_SQL = _with(ASSESSMENT_ITEMS_CTE) + "SELECT * FROM assessment_items"

COURSE_ASSESSMENTS_SQL = _with(SCOPED_COURSE_ROWS_CTE, ASSESSMENT_ITEMS_CTE, COURSE_ASSESSMENTS_CTE) + \
    "SELECT * FROM course_assessments"

TEACHING_CONTENTS_SQL = _with(SCOPED_COURSE_ROWS_CTE, ASSESSMENT_ITEMS_CTE, COURSE_ASSESSMENTS_CTE,
                              TEACHING_CONTENTS_CTE) + "SELECT * FROM teaching_contents"

TRAIL_ASSESSMENTS_SQL = _with(SCOPED_COURSE_ROWS_CTE, SCOPED_TRAIL_ROWS_CTE, SCOPED_TRAILS_CTE,
                              ASSESSMENT_ITEMS_CTE, COURSE_ASSESSMENTS_CTE, TEACHING_CONTENTS_CTE) + """
SELECT t.channel_external_id AS trail_external_id, t.channel_name AS trail_name,
       t.content_name AS trail_content, c.content_name AS course_content, c.channel_name AS course_name,
       a.content_id AS assessment_id, q.assessment_name
FROM scoped_trails t
JOIN teaching_contents c ON c.content_id = t.content_id
JOIN course_assessments a ON a.channel_external_id = c.channel_external_id
JOIN assessment_items q ON q.content_id = a.content_id"""

COURSE_SURVEYS_SQL = _with(COURSE_SURVEYS_CTE) + "SELECT * FROM course_surveys"

LIBRARY_PLACEMENTS_SQL = _with(LIBRARY_PLACEMENTS_CTE) + "SELECT * FROM library_placements"

COURSE_PROFILES_SQL = _with(*PROFILES_BASE) + "SELECT * FROM course_profiles"

CONTENT_REUSE_SQL = _with(*PLACEMENT_BASE, CONTENT_REUSE_CTE) + "SELECT * FROM content_reuse"

COURSE_NAME_PAIRS_SQL = _with(*COURSES_BASE) + f"""
SELECT DISTINCT c1.channel_external_id AS id1, c2.channel_external_id AS id2,
       {_unquote('c1.channel_name')} AS name1, {_unquote('c2.channel_name')} AS name2,
       CAST(1 AS INTEGER) AS distance
FROM scoped_course_rows c1
JOIN scoped_course_rows c2
  ON lower(trim({_unquote('c1.channel_name')}, ' ')) = lower(trim({_unquote('c2.channel_name')}, ' '))
WHERE c1.channel_external_id < c2.channel_external_id"""

TRAIL_CATALOG_SQL = _with(SCOPED_TRAIL_ROWS_CTE) + f""",
trails AS (
  SELECT channel_id, replace(replace(channel_categories, 'CRIAR: ', ''), ';', '; ') AS categories
  FROM (SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY content_id ASC NULLS FIRST,
                                     channel_categories ASC NULLS FIRST) AS rn
        FROM scoped_trail_rows) WHERE rn = 1
),
edits AS (
  SELECT * FROM (
    SELECT origin_channel_id, d, publisher_username, editor_id,
           row_number() OVER (PARTITION BY origin_channel_id ORDER BY d DESC NULLS LAST,
                              editor_id ASC NULLS FIRST, publisher_username ASC NULLS FIRST) AS rn
    FROM (SELECT origin_channel_id, publisher_username, {_safe_date('last_version_date')} AS d,
                 {_to_int('publisher_username')} AS editor_id FROM contents)
  ) WHERE rn = 1
)
SELECT t.channel_id, {_to_int('v.channel_number')} AS trail_id, {_safe_date('v.creation_date')} AS created_on,
       e.d AS last_edited_on, t.categories, v.channel_name AS trail_name,
       {_html('v.description')} AS description, v.duration, {_to_int('v.creator_id')} AS creator_id,
       {_name('uc.first_name', 'uc.last_name')} AS creator_name, e.editor_id,
       {_name('ue.first_name', 'ue.last_name')} AS editor_name
FROM trails t
JOIN channels v ON v.channel_id = t.channel_id
LEFT JOIN users uc ON uc.external_id = v.creator_id
LEFT JOIN edits e ON e.origin_channel_id = t.channel_id
LEFT JOIN users ue ON ue.external_id = e.publisher_username
ORDER BY created_on DESC NULLS LAST"""

COURSE_CONTENT_LISTING_SQL = _with(*PLACEMENT_BASE) + """
SELECT p.channel_name, p.channel_id, l.content_id, l.channel_id AS placement_channel_id,
       CASE WHEN EXISTS (SELECT 1 FROM library_placements b
                         WHERE b.channel_id = p.channel_id AND rtrim(b.content_id, ' ') = '')
            THEN 1 ELSE 0 END AS has_blank_content_id
FROM course_profiles p LEFT JOIN library_placements l ON l.channel_id = p.channel_id"""

# Every check of a course profile ``p`` as a SQL expression, in audit order.
CHECK_EXPRESSIONS = {
    "has_certificate": """CASE WHEN EXISTS (SELECT 1 FROM certificates x
        WHERE rtrim(x.channel_id, ' ') = rtrim(p.channel_id, ' ')) THEN 1 ELSE 0 END""",
    "has_survey": """CASE WHEN EXISTS (SELECT 1 FROM course_surveys s WHERE s.channel_id = p.channel_id)
        THEN 1 ELSE 0 END""",
    "uses_template_survey": f"""CASE WHEN EXISTS (SELECT 1 FROM course_surveys s
        WHERE s.channel_id = p.channel_id AND s.content_id IN {TEMPLATES}) THEN 1 ELSE 0 END""",
    "has_unpublished_content": """CASE WHEN EXISTS (SELECT 1 FROM library_placements l
        WHERE l.channel_id = p.channel_id AND rtrim(l.is_published, ' ') = 'false') THEN 1 ELSE 0 END""",
    "last_publisher_name": f"""(SELECT {_name('u.first_name', 'u.last_name')}
        FROM library_placements l JOIN users u ON u.username = l.publisher_username
        WHERE l.channel_id = p.channel_id AND rtrim(l.is_published, ' ') = 'false'
          AND l.publisher_username IS NOT NULL AND rtrim(l.publisher_username, ' ') <> ''
        ORDER BY {_safe_date('l.last_version_date')} DESC NULLS LAST, u.username, u.external_id
        LIMIT 1)""",
    "shares_content": """CASE WHEN EXISTS (SELECT 1 FROM content_reuse r
        WHERE r.channel_id = p.channel_id AND r.reuse_rank > 1) THEN 1 ELSE 0 END""",
    "no_library_content": """CASE WHEN EXISTS (SELECT 1 FROM library_placements l
        WHERE l.channel_id = p.channel_id) THEN 0 ELSE 1 END""",
    "bad_description": """CASE WHEN p.description IS NOT NULL AND
        length(rtrim(p.description, ' ')) - length(rtrim(replace(p.description, '|', ''), ' ')) <> 3
        THEN 1 ELSE 0 END""",
    "bad_duration": """CASE WHEN p.duration IS NOT NULL AND rtrim(p.duration, ' ') <> ''
        AND length(rtrim(p.duration, ' ')) = 5 AND substr(p.duration, 3, 1) = ':'
        AND trim(substr(p.duration, 1, 2), ' ') <> ''
        AND regexp_full_match(trim(substr(p.duration, 1, 2), ' '), '[+-]?\\$?[0-9]*[.,]?[0-9]*')
        AND trim(substr(p.duration, 4, 2), ' ') <> ''
        AND regexp_full_match(trim(substr(p.duration, 4, 2), ' '), '[+-]?\\$?[0-9]*[.,]?[0-9]*')
        THEN 0 ELSE 1 END""",
    "bad_audience": "CASE WHEN p.audience IS NOT NULL THEN 1 ELSE 0 END",
    "missing_cover": """CASE WHEN p.icon_href IS NULL OR rtrim(p.icon_href, ' ') IN ('', 'NULL')
        THEN 1 ELSE 0 END""",
    "duplicate_name": f"""CASE WHEN EXISTS (SELECT 1 FROM scoped_course_rows o
        WHERE lower(trim({_unquote('o.channel_name')}, ' ')) = lower(trim(p.channel_name, ' '))
          AND o.channel_external_id > p.channel_external_id) THEN 1 ELSE 0 END""",
    "stale_test_course": f"""CASE WHEN contains(lower(p.channel_name), 'teste') AND p.created_on IS NOT NULL
        AND ({AS_OF} - p.created_on) > 15 THEN 1 ELSE 0 END""",
    "bad_audience_intended": f"""CASE WHEN p.audience IS NOT NULL AND
        list_sort(list_transform(string_split(p.audience, ','), lambda x: trim(x, ' '))) =
        list_sort((SELECT list(item_id) FROM scope_lists WHERE list_name = 'required_audiences'))
        THEN 0 ELSE 1 END""",
    "has_blank_content_id": """CASE WHEN EXISTS (SELECT 1 FROM library_placements l
        WHERE l.channel_id = p.channel_id AND rtrim(l.content_id, ' ') = '') THEN 1 ELSE 0 END""",
}

AUDIT_BASE = (SCOPED_COURSE_ROWS_CTE, COURSE_PROFILES_CTE, LIBRARY_PLACEMENTS_CTE,
              COURSE_SURVEYS_CTE, CONTENT_REUSE_CTE)


def check_sql(name: str) -> str:
    """Reference SQL of one check: ``(channel_id, <name>)`` per course profile."""
    return _with(*AUDIT_BASE) + f"SELECT p.channel_id, {CHECK_EXPRESSIONS[name]} AS {name} FROM course_profiles p"


CURATION_AUDIT_SQL = _with(*AUDIT_BASE) + """
SELECT p.created_on, p.channel_id, p.channel_external_id, p.channel_type, p.channel_name, p.description,
       p.duration, p.is_published_to_catalog, p.audience, p.creator_id, p.has_instructor_notification,
       p.creator_name, """ + ",\n       ".join(
    f"{CHECK_EXPRESSIONS[c]} AS {c}" for c in (
        "has_certificate", "has_survey", "uses_template_survey", "has_unpublished_content",
        "last_publisher_name", "shares_content", "no_library_content", "bad_description",
        "bad_duration", "bad_audience", "missing_cover", "duplicate_name", "stale_test_course")) + \
    "\nFROM course_profiles p"


# ---- column views ----

CLEAN_DESCRIPTIONS_SQL = f"SELECT channel_id, {_html('description')} AS description_clean FROM channels"

TRAIL_CATEGORIES_SQL = """
SELECT channel_id, channel_categories AS categories_raw,
       replace(replace(channel_categories, 'CRIAR: ', ''), ';', '; ') AS categories
FROM (SELECT DISTINCT channel_id, channel_categories FROM assignments)"""

COURSE_AUDIENCES_SQL = """
SELECT channel_id, profile_ids, audience,
       CASE WHEN audience IS NULL THEN NULL ELSE
         list_filter(list_transform(string_split(audience, ','), lambda x: trim(x, ' ')), lambda x: x <> '')
       END AS profiles
FROM (SELECT DISTINCT channel_id, profile_ids,
             replace(replace(profile_ids, '''', ''), ';', ', ') AS audience FROM catalog_entries)"""

USER_FULL_NAMES_SQL = f"SELECT external_id, username, {_name('first_name', 'last_name')} AS full_name FROM users"

CHANNEL_DATES_SQL = f"SELECT channel_id, {_safe_date('creation_date')} AS created_on FROM channels"

CONTENT_VERSION_DATES_SQL = f"SELECT content_id, {_safe_date('last_version_date')} AS last_version_on FROM contents"

NUMERIC_CHANNEL_IDS_SQL = f"""
SELECT channel_id, {_to_int('channel_number')} AS channel_number_int, {_to_int('creator_id')} AS creator_id_int
FROM channels"""

DESCRIPTION_PIPE_COUNTS_SQL = """
SELECT channel_id,
       CAST(length(rtrim(description, ' ')) - length(rtrim(replace(description, '|', ''), ' ')) AS INTEGER)
         AS pipe_count
FROM channels"""

CONTENT_EDITORS_SQL = f"""
WITH names AS (SELECT external_id, username, {_name('first_name', 'last_name')} AS full_name FROM users),
by_username AS (
  SELECT username, full_name FROM (
    SELECT *, row_number() OVER (PARTITION BY username ORDER BY external_id) AS rn FROM names) WHERE rn = 1)
SELECT c.content_id, c.publisher_username, i.full_name AS name_by_id, u.full_name AS name_by_username,
       coalesce(i.full_name = u.full_name, false) AS agree
FROM contents c
LEFT JOIN names i ON i.external_id = c.publisher_username AND c.publisher_username <> ''
LEFT JOIN by_username u ON u.username = c.publisher_username AND c.publisher_username <> ''"""

DURATION_FORMAT_PROFILE_SQL = """
SELECT duration, count(*) AS channels,
       (duration IS NOT NULL AND rtrim(duration, ' ') <> '' AND length(rtrim(duration, ' ')) = 5
        AND substr(duration, 3, 1) = ':'
        AND trim(substr(duration, 1, 2), ' ') <> ''
        AND regexp_full_match(trim(substr(duration, 1, 2), ' '), '[+-]?\\$?[0-9]*[.,]?[0-9]*')
        AND trim(substr(duration, 4, 2), ' ') <> ''
        AND regexp_full_match(trim(substr(duration, 4, 2), ' '), '[+-]?\\$?[0-9]*[.,]?[0-9]*'))
       IS TRUE AS passes
FROM channels GROUP BY duration"""

# ---- integrity ----

DANGLING_ASSIGNMENTS_SQL = """
SELECT channel_id, content_id, missing_channel, missing_content, rows FROM (
  SELECT a.channel_id, a.content_id,
         NOT EXISTS (SELECT 1 FROM channels v WHERE v.channel_id = a.channel_id) AS missing_channel,
         NOT EXISTS (SELECT 1 FROM contents c WHERE c.content_id = a.content_id) AS missing_content,
         count(*) AS rows
  FROM assignments a GROUP BY a.channel_id, a.content_id)
WHERE missing_channel OR missing_content"""


def _dangling_sql(t: str, c: str, rt: str, rc: str) -> str:
    return (f"SELECT '{t}.{c} → {rt}.{rc}' AS relationship, count(*) AS \"references\", "
            f"count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {rt} r WHERE r.{rc} = x.{c})) AS dangling "
            f"FROM {t} x WHERE x.{c} IS NOT NULL AND x.{c} <> ''")


REFERENTIAL_INTEGRITY_SUMMARY_SQL = "\nUNION ALL\n".join(_dangling_sql(*r) for r in (
    ("assignments", "channel_id", "channels", "channel_id"),
    ("assignments", "content_id", "contents", "content_id"),
    ("contents", "origin_channel_id", "channels", "channel_id"),
    ("catalog_entries", "channel_id", "channels", "channel_id"),
    ("certificates", "channel_id", "channels", "channel_id"),
    ("certificates", "user_external_id", "users", "external_id"),
    ("channels", "creator_id", "users", "external_id"),
    ("contents", "publisher_username", "users", "username"),
))

DUPLICATE_ASSIGNMENT_ROWS_SQL = """
SELECT channel_id, channel_external_id, channel_name, channel_type, channel_categories,
       master_course_external_id, content_id, content_name, count(*) AS copies
FROM assignments
GROUP BY ALL HAVING count(*) >= 2"""

CHANNEL_NAME_DRIFT_SQL = """
SELECT d.channel_id, d.assignment_name, v.channel_name AS channel_record_name,
       coalesce(replace(d.assignment_name, '''', '') = replace(v.channel_name, '''', ''), false) AS quotes_only
FROM (SELECT DISTINCT channel_id, channel_name AS assignment_name FROM assignments) d
JOIN channels v ON v.channel_id = d.channel_id
WHERE d.assignment_name IS DISTINCT FROM v.channel_name"""

CATALOG_FANOUT_SQL = """
SELECT v.channel_id, count(e.channel_id) AS catalog_rows, count(DISTINCT e.profile_ids) AS distinct_lists
FROM (SELECT DISTINCT channel_id FROM channels) v LEFT JOIN catalog_entries e ON e.channel_id = v.channel_id
GROUP BY v.channel_id HAVING count(e.channel_id) <> 1"""

CLASSES_PER_MASTER_SQL = """
SELECT m.master_course_external_id, count(DISTINCT m.channel_id) AS classes,
       EXISTS (SELECT 1 FROM channels v
               WHERE rtrim(v.channel_number, ' ') = rtrim(m.master_course_external_id, ' ')) AS master_found
FROM assignments m
WHERE m.master_course_external_id IS NOT NULL
  AND rtrim(m.master_course_external_id, ' ') NOT IN ('', 'NULL')
GROUP BY m.master_course_external_id"""

ORPHAN_CONTENTS_SQL = """
SELECT content_id, name, origin_channel_id FROM contents c
WHERE NOT EXISTS (SELECT 1 FROM channels v WHERE v.channel_id = c.origin_channel_id)"""

UNKNOWN_CREATORS_SQL = """
SELECT channel_id, creator_id FROM channels v
WHERE creator_id IS NOT NULL AND rtrim(creator_id, ' ') <> ''
  AND NOT EXISTS (SELECT 1 FROM users u WHERE u.external_id = v.creator_id)"""

ORPHAN_AUDIENCE_CHANNELS_SQL = f"""
SELECT DISTINCT channel_id, profile_ids FROM catalog_entries WHERE profile_ids ILIKE {ORPHAN_PATTERN}"""

DUPLICATE_NAME_GROUPS_SQL = _with(*PROFILES_BASE) + """
SELECT lower(trim(channel_name, ' ')) AS name_key, count(DISTINCT channel_id) AS courses,
       list_sort(list_distinct(list(channel_id))) AS channel_ids
FROM course_profiles WHERE channel_name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT channel_id) >= 2"""

# ---- analytics ----

COURSE_AGE_DAYS_SQL = _with(*PROFILES_BASE) + f"""
SELECT channel_id, CAST({AS_OF} - created_on AS INTEGER) AS age_days FROM course_profiles"""

_AUDIT_FLAGS = ("has_certificate", "has_survey", "uses_template_survey", "has_unpublished_content",
                "shares_content", "no_library_content", "bad_description", "bad_duration", "bad_audience",
                "bad_audience_intended", "missing_cover", "duplicate_name", "stale_test_course",
                "has_blank_content_id")

_FLAGS_CTE = ",\nflags AS (SELECT p.channel_id, p.creator_id, p.creator_name, " + ", ".join(
    f"{CHECK_EXPRESSIONS[c]} AS {c}" for c in _AUDIT_FLAGS) + " FROM course_profiles p)\n"

AUDIT_SUMMARY_SQL = _with(*AUDIT_BASE) + _FLAGS_CTE + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS check_name, CAST(coalesce(sum({c}), 0) AS BIGINT) AS flagged, count(*) AS courses FROM flags"
    for c in _AUDIT_FLAGS)

AUDIT_BY_CREATOR_SQL = _with(*AUDIT_BASE) + _FLAGS_CTE + """
SELECT creator_id, min(creator_name) AS creator_name, count(*) AS courses,
       count(*) FILTER (WHERE bad_description + bad_duration + missing_cover + duplicate_name
                        + stale_test_course + no_library_content + has_unpublished_content > 0)
         AS courses_with_issue,
       CAST(sum(bad_description + bad_duration + missing_cover + duplicate_name + stale_test_course
                + no_library_content + has_unpublished_content) AS BIGINT) AS issue_count
FROM flags GROUP BY creator_id"""

TRAIL_COURSE_LINKS_SQL = _with(SCOPED_COURSE_ROWS_CTE, SCOPED_TRAIL_ROWS_CTE) + f""",
ws_items AS (SELECT content_id FROM contents WHERE origin_channel_id IN {ASSESSMENT_WS}
             OR origin_channel_id IN {LIBRARY_WS}),
labels AS (SELECT channel_id, replace(channel_name, '''', '') AS label FROM (
  SELECT channel_id, channel_name, row_number() OVER (PARTITION BY channel_id
         ORDER BY content_id ASC NULLS FIRST, channel_name ASC NULLS FIRST) AS rn FROM assignments)
  WHERE rn = 1)
SELECT t.channel_id AS trail_id, c.channel_id AS course_id, lt.label AS trail_name, lc.label AS course_name,
       count(DISTINCT t.content_id) AS shared_items
FROM scoped_trail_rows t JOIN scoped_course_rows c ON c.content_id = t.content_id
LEFT JOIN labels lt ON lt.channel_id = t.channel_id
LEFT JOIN labels lc ON lc.channel_id = c.channel_id
WHERE t.content_id <> '' AND t.content_id NOT IN (SELECT content_id FROM ws_items)
GROUP BY ALL"""

TRAIL_ASSESSMENT_COVERAGE_SQL = "WITH ta AS (" + TRAIL_ASSESSMENTS_SQL + """)
SELECT trail_external_id, trail_name, count(DISTINCT assessment_id) AS assessments,
       count(DISTINCT course_name) AS courses, count(*) AS rows
FROM ta GROUP BY ALL"""

ASSESSMENT_USAGE_SQL = "WITH ta AS (" + TRAIL_ASSESSMENTS_SQL + "), " + \
    ",".join((SCOPED_COURSE_ROWS_CTE, ASSESSMENT_ITEMS_CTE, COURSE_ASSESSMENTS_CTE)) + """
SELECT q.content_id, q.assessment_name,
       (SELECT count(DISTINCT channel_external_id) FROM course_assessments a WHERE a.content_id = q.content_id)
         AS courses,
       (SELECT count(DISTINCT trail_external_id) FROM ta WHERE ta.assessment_id = q.content_id) AS trails
FROM assessment_items q"""

LIBRARY_ITEM_USAGE_SQL = _with(*PLACEMENT_BASE) + f"""
SELECT c.content_id, c.name, c.origin_channel_id,
       count(l.channel_id) AS placements, count(DISTINCT l.channel_id) AS channels,
       count(DISTINCT p.channel_id) AS courses
FROM contents c
LEFT JOIN library_placements l ON l.content_id = c.content_id
LEFT JOIN course_profiles p ON p.channel_id = l.channel_id
WHERE c.origin_channel_id IN {LIBRARY_WS}
GROUP BY c.content_id, c.name, c.origin_channel_id"""

UNUSED_LIBRARY_ITEMS_SQL = f"""
SELECT content_id, name, origin_channel_id, is_published FROM contents c
WHERE origin_channel_id IN {LIBRARY_WS}
  AND NOT EXISTS (SELECT 1 FROM assignments a WHERE a.content_id = c.content_id)"""

TOP_LIBRARY_ITEMS_SQL = "WITH u AS (" + LIBRARY_ITEM_USAGE_SQL + """)
SELECT CAST(row_number() OVER (ORDER BY courses DESC, content_id) AS INTEGER) AS rank, content_id, name, courses
FROM u ORDER BY courses DESC, content_id LIMIT 20"""

CONTENT_CHANNEL_COUNTS_SQL = """
SELECT content_id, count(*) AS placements, count(DISTINCT channel_id) AS channels,
       count(*) - count(DISTINCT channel_id) AS repeated_placements
FROM assignments GROUP BY content_id"""

AUDIENCE_PROFILE_COUNTS_SQL = _with(*PROFILES_BASE) + """,
pieces AS (SELECT channel_id, trim(unnest(string_split(audience, ',')), ' ') AS profile FROM course_profiles
           WHERE audience IS NOT NULL)
SELECT profile, count(DISTINCT channel_id) AS courses,
       profile IN (SELECT item_id FROM scope_lists WHERE list_name = 'required_audiences') AS is_required
FROM pieces WHERE profile <> '' GROUP BY profile"""

COURSE_LEARNER_COUNTS_SQL = _with(*PROFILES_BASE) + """
SELECT p.channel_id, count(DISTINCT x.user_external_id) AS learners,
       count(DISTINCT x.certificate_id) AS certificates
FROM course_profiles p LEFT JOIN certificates x ON x.channel_id = p.channel_id
GROUP BY p.channel_id"""

FIRST_CONTENT_PER_CHANNEL_SQL = """
SELECT channel_id, channel_external_id, channel_name, channel_type, channel_categories,
       master_course_external_id, content_id, content_name FROM (
  SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY content_id ASC NULLS FIRST,
         channel_external_id ASC NULLS FIRST, channel_name ASC NULLS FIRST, channel_type ASC NULLS FIRST,
         channel_categories ASC NULLS FIRST, master_course_external_id ASC NULLS FIRST,
         content_name ASC NULLS FIRST) AS rn
  FROM assignments) WHERE rn = 1"""

SOURCE_INGEST_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
    f"(SELECT count(DISTINCT {k}) FROM {t}) AS distinct_keys, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows, "
    f"(SELECT count(*) FROM {t} WHERE {k} IS NULL) AS null_keys"
    for t, k in (("assignments", "channel_id"), ("channels", "channel_id"),
                 ("catalog_entries", "channel_id"), ("contents", "content_id"),
                 ("users", "external_id"), ("certificates", "certificate_id"),
                 ("scope_lists", "list_name")))

# ---- single checks ----

HAS_CERTIFICATE_SQL = check_sql("has_certificate")
HAS_SURVEY_SQL = check_sql("has_survey")
USES_TEMPLATE_SURVEY_SQL = check_sql("uses_template_survey")
HAS_UNPUBLISHED_CONTENT_SQL = check_sql("has_unpublished_content")
LAST_PUBLISHER_NAME_SQL = check_sql("last_publisher_name")
SHARES_CONTENT_SQL = check_sql("shares_content")
NO_LIBRARY_CONTENT_SQL = check_sql("no_library_content")
BAD_DESCRIPTION_SQL = check_sql("bad_description")
BAD_DURATION_SQL = check_sql("bad_duration")
BAD_AUDIENCE_SQL = check_sql("bad_audience")
BAD_AUDIENCE_INTENDED_SQL = check_sql("bad_audience_intended")
MISSING_COVER_SQL = check_sql("missing_cover")
DUPLICATE_NAME_SQL = check_sql("duplicate_name")
STALE_TEST_COURSE_SQL = check_sql("stale_test_course")
HAS_BLANK_CONTENT_ID_SQL = check_sql("has_blank_content_id")

# ---- runs ----

CURATION_AUDIT_MERGE_SQL = _with(*AUDIT_BASE) + f"""
SELECT p.channel_id, {AS_OF} AS audited_on, """ + ",\n       ".join(
    f"{CHECK_EXPRESSIONS[c]} AS {c}" for c in (
        "has_certificate", "has_survey", "uses_template_survey", "has_unpublished_content",
        "shares_content", "no_library_content", "bad_description", "bad_duration", "bad_audience",
        "missing_cover", "duplicate_name", "stale_test_course")) + "\nFROM course_profiles p"

CATALOG_REPORTS_RUN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, (SELECT count(*) FROM ({sql})) AS row_count"
    for name, sql in (("trail_catalog", TRAIL_CATALOG_SQL), ("trail_assessments", TRAIL_ASSESSMENTS_SQL),
                      ("course_content_listing", COURSE_CONTENT_LISTING_SQL),
                      ("curation_audit", CURATION_AUDIT_SQL)))

_TEXT_COLUMNS = {
    "assignments": ["channel_id", "channel_external_id", "channel_name", "channel_type", "channel_categories",
                    "master_course_external_id", "content_id", "content_name"],
    "channels": ["channel_id", "channel_number", "channel_name", "creator_id", "description", "duration",
                 "creation_date", "has_instructor_notification", "is_published_to_catalog", "icon_href"],
    "catalog_entries": ["channel_id", "profile_ids"],
    "contents": ["content_id", "name", "origin_channel_id", "last_version_date", "publisher_username",
                 "is_published"],
    "users": ["external_id", "username", "first_name", "last_name"],
    "certificates": ["channel_id", "user_external_id"],
    "scope_lists": ["list_name", "item_id", "label"],
}

MISSING_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) FILTER (WHERE rtrim({c}, ' ') = '') AS empty_count, "
    f"count(*) FILTER (WHERE rtrim({c}, ' ') = 'NULL') AS null_text_count, "
    f"count(*) FILTER (WHERE starts_with({c}, ' ') OR ends_with({c}, ' ')) AS padded_count FROM {t}"
    for t, cols in _TEXT_COLUMNS.items() for c in cols)

# ---- certificates ----

_LATE = "(epoch_us(loaded_at) - epoch_us(issued_at) > CAST(172800000000 AS BIGINT))"
_ISSUE_DAY = "(DATE '1970-01-01' + CAST(floor(epoch_us(issued_at) / 86400000000) AS INTEGER))"

CERTIFICATE_DAILY_COUNTS_SQL = f"""
SELECT channel_id, {_ISSUE_DAY} AS issue_day, count(DISTINCT certificate_id) AS certificates,
       count(DISTINCT user_external_id) AS learners
FROM certificates WHERE NOT {_LATE} GROUP BY ALL"""

LATE_CERTIFICATE_QUARANTINE_SQL = f"""
SELECT DISTINCT certificate_id, channel_id, user_external_id,
       CAST(issued_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS issued_at,
       CAST(loaded_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS loaded_at,
       (epoch_us(loaded_at) - epoch_us(issued_at)) / 3600000000.0 AS lateness_hours
FROM certificates WHERE {_LATE}"""

CERTIFICATE_TOTALS_UPSERT_SQL = """
SELECT channel_id, count(DISTINCT certificate_id) AS certificates, count(DISTINCT user_external_id) AS learners,
       CAST(min(issued_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS first_issued_at,
       CAST(max(issued_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_issued_at,
       CAST(max(loaded_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_loaded_at
FROM certificates GROUP BY channel_id"""

CONTENT_SHARE_COMPONENTS_SQL = "WITH RECURSIVE " + ",".join(PROFILES_BASE) + f""",
held AS (
  SELECT DISTINCT a.channel_id, a.content_id FROM assignments a
  WHERE a.channel_id IN (SELECT channel_id FROM course_profiles) AND a.content_id <> ''
    AND a.content_id NOT IN (SELECT content_id FROM contents
                             WHERE origin_channel_id IN {ASSESSMENT_WS} OR origin_channel_id IN {LIBRARY_WS})),
edges AS (SELECT DISTINCT h1.channel_id AS a, h2.channel_id AS b FROM held h1 JOIN held h2
          ON h1.content_id = h2.content_id),
reach(a, b) AS (
  SELECT channel_id, channel_id FROM course_profiles
  UNION
  SELECT r.a, e.b FROM reach r JOIN edges e ON e.a = r.b)
SELECT a AS channel_id, min(b) AS component_id, count(*) AS component_size FROM reach GROUP BY a"""

# ---- further analytics ----

COURSE_CERTIFICATE_TREND_SQL = _with(*PROFILES_BASE) + f"""
SELECT x.channel_id, p.channel_name, CAST(date_trunc('month', {_ISSUE_DAY}) AS DATE) AS issue_month,
       count(DISTINCT x.certificate_id) AS certificates, count(DISTINCT x.user_external_id) AS learners
FROM certificates x JOIN course_profiles p ON p.channel_id = x.channel_id
GROUP BY ALL"""

UNPUBLISHED_ITEMS_IN_USE_SQL = _with(*PLACEMENT_BASE) + """
SELECT l.content_id, any_value(c.name) AS name, min(l.publisher_username) AS publisher_username,
       min(l.last_version_date) AS last_version_date, count(DISTINCT l.channel_id) AS courses
FROM library_placements l
JOIN course_profiles p ON p.channel_id = l.channel_id
LEFT JOIN contents c ON c.content_id = l.content_id
WHERE rtrim(l.is_published, ' ') = 'false'
GROUP BY l.content_id"""

TRAIL_LEARNER_PROGRESS_SQL = "WITH links AS (" + TRAIL_COURSE_LINKS_SQL + f"""),
sizes AS (SELECT trail_id, count(*) AS courses FROM links GROUP BY trail_id),
earned AS (SELECT channel_id, user_external_id, min(issued_at) AS issued_at FROM certificates
           WHERE user_external_id IS NOT NULL GROUP BY ALL),
progress AS (
  SELECT l.trail_id, e.user_external_id, s.courses, count(*) AS courses_certified, max(e.issued_at) AS issued_at
  FROM links l JOIN sizes s ON s.trail_id = l.trail_id JOIN earned e ON e.channel_id = l.course_id
  GROUP BY l.trail_id, e.user_external_id, s.courses)
SELECT trail_id, user_external_id, courses, courses_certified,
       CASE WHEN courses_certified = courses THEN {_ISSUE_DAY} END AS completed_on
FROM progress"""

CERTIFICATES_WHILE_UNPUBLISHED_SQL = _with(*PROFILES_BASE) + """,
issued AS (
  SELECT DISTINCT a.channel_id, a.content_id, x.certificate_id, x.user_external_id, x.issued_at
  FROM assignments a JOIN course_profiles p ON p.channel_id = a.channel_id
  JOIN certificates x ON x.channel_id = a.channel_id),
states AS (
  SELECT i.channel_id, i.content_id, i.certificate_id, i.user_external_id, i.issued_at,
         last(c.is_published ORDER BY c.changed_at, c.change_id) AS state
  FROM issued i JOIN publication_changes c ON c.content_id = i.content_id AND c.changed_at <= i.issued_at
  GROUP BY ALL)
SELECT channel_id, content_id, count(DISTINCT certificate_id) AS certificates,
       count(DISTINCT user_external_id) AS learners,
       CAST(min(issued_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS first_issued_at,
       CAST(max(issued_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_issued_at
FROM states WHERE state = 'false' GROUP BY channel_id, content_id"""

_CHECKS_BY_ROW = "(UNPIVOT {} ON COLUMNS(* EXCLUDE (channel_id, audited_on)) INTO NAME check_name VALUE flag)"
AUDIT_RUN_CHANGES_SQL = "WITH earlier AS (" + CURATION_AUDIT_MERGE_SQL.replace(AS_OF, "DATE '2026-11-01'") + \
    "), later AS (" + CURATION_AUDIT_MERGE_SQL + f""")
SELECT channel_id, check_name, b.flag AS value_before, a.flag AS value_after
FROM {_CHECKS_BY_ROW.format("earlier")} b FULL JOIN {_CHECKS_BY_ROW.format("later")} a USING (channel_id, check_name)
WHERE b.flag IS DISTINCT FROM a.flag"""

# ---- offline time, learners and classes ----

CERTIFICATE_HOURLY_STREAM_SQL = """
SELECT channel_id, CAST(date_trunc('hour', issued_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS hour_start,
       count(DISTINCT certificate_id) AS certificates
FROM certificates
WHERE loaded_at - issued_at <= INTERVAL 48 HOURS
  AND date_trunc('hour', issued_at) + INTERVAL 49 HOURS <= (SELECT max(issued_at) FROM certificates)
GROUP BY ALL"""

COURSE_OFFLINE_TIME_SQL = _with(*PROFILES_BASE) + f""",
states AS (
  SELECT content_id, changed_at AT TIME ZONE 'UTC' AS since, is_published, change_id,
         lead(changed_at AT TIME ZONE 'UTC', 1, CAST({AS_OF} AS TIMESTAMP))
           OVER (PARTITION BY content_id ORDER BY changed_at, change_id) AS until
  FROM publication_changes WHERE changed_at AT TIME ZONE 'UTC' < CAST({AS_OF} AS TIMESTAMP)),
offline AS (
  SELECT DISTINCT a.channel_id, s.since, s.until
  FROM assignments a JOIN course_profiles p ON p.channel_id = a.channel_id
  JOIN states s ON s.content_id = a.content_id AND s.is_published = 'false' AND s.since < s.until),
begun AS (
  SELECT *, coalesce(since > max(until) OVER (PARTITION BY channel_id ORDER BY since, until
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS begins FROM offline),
numbered AS (
  SELECT *, count(*) FILTER (begins) OVER (PARTITION BY channel_id ORDER BY since, until
            ROWS UNBOUNDED PRECEDING) AS stretch FROM begun),
stretches AS (
  SELECT channel_id, max(until) AS until, epoch_us(max(until)) - epoch_us(min(since)) AS micros
  FROM numbered GROUP BY channel_id, stretch)
SELECT p.channel_id, count(s.micros) AS periods, coalesce(sum(s.micros), 0) / 3.6e9 AS offline_hours,
       coalesce(max(s.micros), 0) / 3.6e9 AS longest_hours,
       coalesce(bool_or(s.until = CAST({AS_OF} AS TIMESTAMP)), false) AS offline_now
FROM course_profiles p LEFT JOIN stretches s ON s.channel_id = p.channel_id GROUP BY p.channel_id"""

TRAIL_COMPLETION_CURVE_SQL = "WITH links AS (" + TRAIL_COURSE_LINKS_SQL + f"""),
sizes AS (SELECT trail_id, count(*) AS courses FROM links GROUP BY trail_id),
earned AS (SELECT channel_id, user_external_id, CAST(min(issued_at) AT TIME ZONE 'UTC' AS DATE) AS earned_on
           FROM certificates
           WHERE user_external_id IS NOT NULL AND CAST(issued_at AT TIME ZONE 'UTC' AS DATE) < {AS_OF} GROUP BY ALL),
times AS (
  SELECT l.trail_id, count(*) = s.courses AS done,
         CASE WHEN count(*) = s.courses THEN max(e.earned_on) ELSE {AS_OF} END - min(e.earned_on) AS days
  FROM links l JOIN sizes s ON s.trail_id = l.trail_id JOIN earned e ON e.channel_id = l.course_id
  GROUP BY l.trail_id, e.user_external_id, s.courses),
steps AS (
  SELECT trail_id, days, count(*) AS completed,
         (SELECT count(*) FROM times o WHERE o.trail_id = t.trail_id AND o.days >= t.days) AS at_risk
  FROM times t WHERE done GROUP BY trail_id, days)
SELECT trail_id, CAST(days AS INT) AS days, completed, at_risk,
       1 - (SELECT product(1 - o.completed / o.at_risk) FROM steps o
            WHERE o.trail_id = s.trail_id AND o.days <= s.days) AS share_done
FROM steps s"""

AUDIT_CUBE_SQL = _with(*AUDIT_BASE) + _FLAGS_CTE + """,
courses AS (
  SELECT p.creator_id, p.channel_type, CAST(date_trunc('month', p.created_on) AS DATE) AS created_month,
         bad_description + bad_duration + missing_cover + duplicate_name + stale_test_course + no_library_content
           + has_unpublished_content > 0 AS issue
  FROM flags f JOIN course_profiles p ON p.channel_id = f.channel_id)
SELECT grouping(creator_id) = 0 AS by_creator, grouping(channel_type) = 0 AS by_type, grouping(created_month) = 0 AS by_month,
       creator_id, channel_type, created_month, count(*) AS courses, count(*) FILTER (issue) AS courses_with_issue
FROM courses GROUP BY CUBE (creator_id, channel_type, created_month)"""

COURSE_ORDER_SQL = "WITH links AS (" + TRAIL_COURSE_LINKS_SQL + """),
earned AS (SELECT channel_id, user_external_id, min(issued_at) AS at FROM certificates
           WHERE user_external_id IS NOT NULL GROUP BY ALL),
taken AS (SELECT l.trail_id, l.course_id, e.user_external_id, e.at FROM links l JOIN earned e ON e.channel_id = l.course_id),
leads AS (
  SELECT a.trail_id, a.course_id, b.course_id AS other_id, count(*) FILTER (a.at < b.at) - count(*) FILTER (a.at > b.at) AS lead
  FROM taken a JOIN taken b ON b.trail_id = a.trail_id AND b.user_external_id = a.user_external_id AND b.course_id <> a.course_id
  GROUP BY ALL),
places AS (
  SELECT l.trail_id, l.course_id,
         (SELECT count(*) FROM taken t WHERE t.trail_id = l.trail_id AND t.course_id = l.course_id) AS learners,
         (SELECT count(*) FROM leads d WHERE d.trail_id = l.trail_id AND d.course_id = l.course_id AND d.lead > 0) AS goes_before,
         (SELECT count(*) FROM leads d WHERE d.trail_id = l.trail_id AND d.course_id = l.course_id AND d.lead < 0) AS goes_after
  FROM links l)
SELECT *, rank() OVER (PARTITION BY trail_id ORDER BY goes_before - goes_after DESC) AS position FROM places"""

LEARNER_TRAINING_TIME_SQL = """
WITH taken AS (SELECT DISTINCT user_external_id, CAST(year(issued_at AT TIME ZONE 'UTC') AS INT) AS year, channel_id
               FROM certificates WHERE user_external_id IS NOT NULL),
timed AS (SELECT t.*, CASE WHEN regexp_full_match(trim(c.duration, ' '), '[0-9]{2}:[0-5][0-9]') THEN trim(c.duration, ' ') END AS d
          FROM taken t LEFT JOIN channels c ON c.channel_id = t.channel_id)
SELECT user_external_id, year, count(*) AS courses,
       CAST(coalesce(sum(CAST(d[1:2] AS BIGINT) * 60 + CAST(d[4:5] AS BIGINT)), 0) AS BIGINT) AS minutes,
       count(*) FILTER (d IS NULL) AS courses_without_duration
FROM timed GROUP BY user_external_id, year"""

CLASS_ITEM_DIFFERENCES_SQL = """
WITH classes AS (SELECT DISTINCT channel_id, rtrim(master_course_external_id, ' ') AS master_id FROM assignments
                 WHERE rtrim(master_course_external_id, ' ') NOT IN ('', 'NULL')),
own AS (SELECT channel_id, list(DISTINCT content_id) AS items FROM assignments GROUP BY channel_id),
masters AS (SELECT rtrim(replace(channel_external_id, '''', ''), ' ') AS master_id, list(DISTINCT content_id) AS items
            FROM assignments GROUP BY 1)
SELECT c.channel_id, c.master_id, CASE WHEN m.items IS NOT NULL THEN list_sort(list_filter(m.items, lambda i: NOT list_contains(o.items, i))) END AS missing,
       CASE WHEN m.items IS NOT NULL THEN list_sort(list_filter(o.items, lambda i: NOT list_contains(m.items, i))) END AS extra
FROM classes c JOIN own o ON o.channel_id = c.channel_id LEFT JOIN masters m ON m.master_id = c.master_id"""

COURSE_MERGE_SQL = _with(*PROFILES_BASE) + """,
named AS (SELECT channel_id, lower(trim(channel_name, ' ')) AS name, channel_external_id FROM course_profiles
          WHERE channel_name IS NOT NULL),
merged AS (
  SELECT channel_id, first_value(channel_id) OVER (PARTITION BY name
         ORDER BY channel_external_id DESC NULLS LAST, channel_id DESC) AS survivor_id FROM named)
SELECT m.channel_id, m.survivor_id,
       (SELECT count(DISTINCT a.content_id) FROM assignments a WHERE a.channel_id = m.channel_id
        AND a.content_id NOT IN (SELECT o.content_id FROM assignments o WHERE o.channel_id = m.survivor_id)) AS items_added,
       (SELECT count(DISTINCT x.certificate_id) FROM certificates x WHERE x.channel_id = m.channel_id) AS certificates_moved,
       (SELECT count(DISTINCT x.user_external_id) FROM certificates x WHERE x.channel_id = m.channel_id
        AND x.user_external_id NOT IN (SELECT o.user_external_id FROM certificates o WHERE o.channel_id = m.survivor_id
                                       AND o.user_external_id IS NOT NULL)) AS learners_added
FROM merged m WHERE m.channel_id <> m.survivor_id"""
