"""Hosts, paths and stated rules of all pages against SQL."""

from __future__ import annotations

import os

from conftest import duck
from helpers import assert_same_rows

from patchscope.llm.queries import JUDGED_URLS_SQL, judged_urls


def test_stated_rules_match_sql(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    assert_same_rows(judged_urls(spark, folder).select("page_id", "host", "path", "rule"), duck(folder), JUDGED_URLS_SQL)
