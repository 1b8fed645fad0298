"""Tests for the command-line interface and the settings file."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest

from riskloom.cli import build_parser, main
from riskloom.models.evaluation import save_operating_point
from riskloom.operators.decisions import MisclassificationCosts
from riskloom.sources.catalog import Tables
from riskloom.sources.store import Store
from tests.support import load

EXAMPLE = str(Path(__file__).parents[1] / "examples" / "run.toml")


def test_csv_without_ids_is_scored_at_the_stored_threshold(spark, tiny_dir, tmp_path):
    applications = load(tiny_dir, "application_train").drop("sk_id_curr").to_pandas()
    applications.rename(columns=str.upper).to_csv(tmp_path / "in.csv", index=False)
    save_operating_point(
        Store(spark, f"{tmp_path}/model"), 0.3, MisclassificationCosts(), {}
    )
    path_args = ["--out", f"{tmp_path}/model", "--input", f"{tmp_path}/in.csv"]
    main(
        [
            "score_with_saved_model",
            "--data",
            tiny_dir,
            *path_args,
            "--output",
            f"{tmp_path}/scored",
        ]
    )
    scored = pd.concat(map(pd.read_csv, tmp_path.glob("scored/*.csv")))
    assert list(scored) == [
        "submission_id",
        "sk_id_curr",
        "probability_default",
        "decision",
    ]
    assert sorted(scored["submission_id"]) == list(range(len(applications)))
    assert (
        (scored["probability_default"] < 0.3) == (scored["decision"] == "approve")
    ).all()


def test_all_null_extra_categorical_column_is_read_as_string(spark, tiny_dir, tmp_path):
    applications = load(tiny_dir, "new_applications").to_pandas().assign(branch=None)
    applications.to_csv(tmp_path / "new_applications.csv", index=False)
    df = Tables(spark, str(tmp_path)).applications(categories=["branch", "code_gender"])
    assert dict(df.dtypes)["branch"] == "string"
    assert sorted(row.submitted_at for row in df.collect()) == sorted(
        applications["submitted_at"]
    )


def test_result_is_saved_and_printed(spark, tiny_dir, tmp_path, capsys):
    main(["data_overview", "--data", tiny_dir, "--save", f"{tmp_path}/overview"])
    assert "default_rate" in capsys.readouterr().out
    assert pd.read_parquet(tmp_path / "overview")["n_rows"].item() == 200
