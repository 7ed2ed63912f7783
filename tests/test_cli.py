"""The command line that runs one query and writes its result."""

import os
import tempfile

import pytest

from curato.__main__ import available, main


def test_lists_every_query(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert names == available()
    assert {"trail_catalog", "curation_audit", "certificate_daily_counts"} <= set(names)


def test_rejects_an_unknown_query():
    with pytest.raises(SystemExit):
        main(["no_such_query", "src", "out"])


def test_writes_the_result(spark, data_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="curato-cli-"), "listing")
    assert main(["course_content_listing", os.path.join(data_dir, "sf0.001"), out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["channel_name", "channel_id", "content_id", "placement_channel_id",
                               "has_blank_content_id"]
    assert written.count() > 0
    with pytest.raises(Exception, match="ALREADY_EXISTS"):  # an existing folder is left alone
        main(["course_content_listing", os.path.join(data_dir, "sf0.001"), out])
