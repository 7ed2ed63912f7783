"""Learner progress, items that were offline, and audits compared over time, on hand-worked catalogs.

All ids, names and dates below are made up for the tests.
"""

import datetime as dt
import tempfile

from catalog_builder import assignment, build, channel
from curato.plans import analytics as A
from curato.plans import runner as N
from curato.sources.versions import read_newest


def at(month, day, hour=0):
    return dt.datetime(2026, month, day, hour, tzinfo=dt.timezone.utc)


def certificate(number, course, learner, issued):
    return (number, course, learner, issued, issued)


def test_a_trail_is_complete_on_the_day_of_the_last_missing_certificate(spark):
    ctx = build(
        spark, channels=[channel(c, "1", c) for c in ("t", "c1", "c2")],
        assignments=[assignment("t", "9", "TR Um", "a", "A"), assignment("t", "9", "TR Um", "b", "B"),
                     assignment("c1", "1", "Um", "a", "A"), assignment("c2", "2", "Dois", "b", "B")],
        certificates=[certificate(1, "c1", "u", at(1, 5)), certificate(2, "c2", "u", at(3, 1, 23)),
                      certificate(3, "c2", "u", at(4, 1)), certificate(3, "c2", "u", at(4, 1)),
                      certificate(4, "c1", "v", at(1, 1)), certificate(5, "c1", None, at(1, 1)),
                      certificate(6, "other", "w", at(1, 1))])
    assert sorted(map(tuple, A.trail_learner_progress(ctx).collect())) == [
        ("t", "u", 2, 2, dt.date(2026, 3, 1)), ("t", "v", 2, 1, None)]


def test_certificates_count_while_an_item_is_offline(spark):
    changes = [(1, "i", "false", at(1, 10)), (2, "i", "true", at(3, 5)),  # offline over two ends of months
               (2, "i", "true", at(3, 5)), (3, "i", "true", at(5, 1)), (4, "i", "false", at(5, 1)),
               (5, "j", "false", at(2, 1)), (6, "j", "true", at(2, 1)), (7, "elsewhere", "false", at(1, 1))]
    moments = [at(1, 9), at(1, 10), at(2, 15), at(3, 4), at(3, 5), at(4, 30), at(5, 1), at(7, 1)]
    ctx = build(spark, channels=[channel("c", "1", "c")], changes=changes,
                assignments=[assignment("c", "1", "c", item, "n") for item in ("i", "i", "j", "k")],
                certificates=[certificate(n, "c", "u" if n < 4 else None, moment)
                              for n, moment in enumerate(moments)] + [certificate(2, "c", "u", at(2, 15))])
    found = A.certificates_while_unpublished(ctx).selectExpr(
        "channel_id", "content_id", "certificates", "learners", "string(first_issued_at)", "string(last_issued_at)")
    assert list(map(tuple, found.collect())) == [("c", "i", 5, 1, "2026-01-10 00:00:00", "2026-07-01 00:00:00")]


def test_audit_history_lists_what_changed(spark):
    history = tempfile.mkdtemp(prefix="curato-history-")
    first, second, third = dt.date(2026, 1, 10), dt.date(2026, 1, 20), dt.date(2026, 1, 21)

    def changes(day, previous, *courses):
        ctx = build(spark, as_of=day, channels=[channel(c, "1", f"Curso teste {c}") for c in courses],
                    assignments=[assignment(c, c, f"Curso teste {c}", "i", "n") for c in courses])
        return sorted(map(tuple, N.audit_changes(ctx, previous, history).collect()))

    assert changes(second, first, "a") == [("a", "stale_test_course", 0, 1)]
    found = changes(third, second, "b")
    assert len(found) == 2 * len(N.MERGE_FLAGS)
    assert {row[0] for row in found if row[3] is None} == {"a"} and {row[0] for row in found if row[2] is None} == {"b"}
    assert changes(third, second, "a") == []  # replaces the run of that date
    assert read_newest(spark, f"{history}/audited_on={first}").count() == 1
