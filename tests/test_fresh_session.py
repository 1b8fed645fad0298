"""Tests for jobs run first in a new Spark session, when column expression IDs are lowest."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa

from tests.support import add_file, load

CHUNKED_CURVE_SCRIPT = """
import sys
from riskloom.operators import running
from riskloom.plans.evaluation import precision_recall_points
from riskloom.session import build_session

running.SLAB_ROWS = 40
spark = build_session("local[2]", {"spark.sql.shuffle.partitions": "2"})
precision_recall_points(spark, sys.argv[1]).write.parquet(f"{sys.argv[1]}/curve.parquet")
"""


def test_precision_recall_curve_across_multiple_chunks(tmp_path):
    ids = np.arange(200)
    scores = {
        "sk_id_curr": ids,
        "cohort": ["test"] * 200,
        "target": ids % 2,
        "score": ids / 200,
    }
    add_file(tmp_path, "past_scores", pa.table(scores))
    command = [sys.executable, "-c", CHUNKED_CURVE_SCRIPT, str(tmp_path)]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=300)
    curve = load(tmp_path, "curve").sort_by("threshold")
    np.testing.assert_array_equal(curve["n_flagged"], 200 - ids)
    np.testing.assert_allclose(curve["recall"], (100 - ids // 2) / 100)
