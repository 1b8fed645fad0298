"""Round-trip tests for writing and reading WARC archives."""

import base64
import gzip
import hashlib
import io
import re

import pyarrow as pa
import pytest

from riskloom.llm.jobs import archived_pages
from riskloom.llm.jobs_sql import ARCHIVED_PAGES_SQL
from riskloom.llm.warc import ArchiveSettings, read_archives, write_archives
from tests.support import collect_by_key

SMALL_FILES = ArchiveSettings(max_file_bytes=6000, shard_bytes=60_000)


def test_writes_one_record_per_row_including_duplicates_and_null_ids(spark, tmp_path):
    page_ids = [1, 1, 2, 2, None]
    pages = pa.table({"page_id": page_ids, "url": ["u"] * 5, "html": ["x" * 1000] * 5})
    write_archives(spark.createDataFrame(pages), str(tmp_path))
    records = collect_by_key(read_archives(spark, str(tmp_path)), "record_id").values()
    actual = sorted((record.page_id or 0, record.refers_to or 0) for record in records)
    assert actual == [(0, 2), (1, 2), (1, 2), (2, 0), (2, 0)]
