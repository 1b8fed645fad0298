"""Tests for an end-to-end run with small models and reuse of its output in later sessions."""

from __future__ import annotations

import json
import shutil
from pathlib import Path

import pandas as pd
import pytest
from riskloom.plans.explanation import interpret_model
from riskloom.plans.scoring import score_with_trained_model
from tests.support import load


@pytest.fixture(scope="module")
def out_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("run"))


def test_scoring_requires_saved_model(spark, tiny_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="train first"):
        score_with_trained_model(spark, tiny_dir, str(tmp_path))
