"""Tests for application loading and exported bundle scoring against a Python reference."""

from __future__ import annotations

import csv
import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from riskloom.models.exported import read_bundle
from riskloom.operators.cleaning import APPLICATION_RATIOS
from riskloom.plans import features_sql
from riskloom.plans.loading import load_full_applications
from riskloom.plans.scoring import score_with_trained_model
from riskloom.runtime import create_small_df
from riskloom.sources.deliveries import classify_forms, read_lines
from riskloom.sources.schemas import DELIVERED_APPLICATION
from tests.support import load, run_sql, session_setting


@pytest.fixture(scope="module")
def bundle(tiny_dir):
    return load(tiny_dir, "trained_bundle").to_pylist()[0]


@pytest.fixture(scope="module")
def score(tiny_dir, bundle):
    """Return a reference scorer that traverses the bundle's trees for (raw score, probability)."""
    history = defaultdict(dict)
    non_null_features = set()
    for query in (
        features_sql.BUREAU_FEATURES,
        features_sql.PREVIOUS_APPLICATION_FEATURES,
    ):
        for row in run_sql(tiny_dir, query).to_pylist():
            history[row["sk_id_curr"]][row["feature"], row["level"]] = row["value"]
            if row["value"] is not None:
                non_null_features.add((row["sk_id_curr"], row["feature"]))
    for row in run_sql(tiny_dir, features_sql.INSTALLMENT_FEATURES).to_pylist():
        history[row["sk_id_curr"]] |= {(name, ""): value for name, value in row.items()}
    previous_applications = load(tiny_dir, "previous_application").to_pandas()
    for name in previous_applications.select_dtypes(object):
        rates = previous_applications.groupby("sk_id_curr")[name].value_counts(
            normalize=True
        )
        for (applicant_id, level), rate in rates.items():
            history[applicant_id][f"prev_{name}_rate", level] = rate
    nodes = {(node["tree_no"], node["node_no"]): node for node in bundle["nodes"]}
    frequent_levels = {
        (i["feature"], i["level"]) for i in bundle["inputs"] if i["kind"] == "level"
    }

    def encode_input(application, spec):
        applicant_id = application["sk_id_curr"]
        key = (spec["feature"], spec["level"])
        fallback = 0.0 if (applicant_id, key[0]) in non_null_features else None
        value = (
            application[key[0]]
            if key[0] in application
            else history[applicant_id].get(key, fallback)
        )
        level = (key[0], "Missing" if value is None else value)
        flags = {
            "missing": value is None,
            "level": level == key,
            "infrequent": level not in frequent_levels,
        }
        return flags.get(spec["kind"], spec["fill"] if value is None else value)

    def score_application(raw):
        sentinels = {
            "days_employed": 365243,
            "code_gender": "XNA",
            "name_family_status": "Unknown",
        }
        cleaned = {
            k: None if pd.isna(v) or sentinels.get(k) == v else v
            for k, v in raw.items()
        }
        cleaned["days_employed_anom"] = int(raw["days_employed"] == 365243)
        for name, numerator, denominator in APPLICATION_RATIOS:
            is_defined = cleaned[numerator] is not None and cleaned[denominator]
            cleaned[name] = (
                cleaned[numerator] / cleaned[denominator] if is_defined else None
            )
        inputs = {i["input_no"]: encode_input(cleaned, i) for i in bundle["inputs"]}
        margin = 0.0
        for tree_no in {tree_no for tree_no, _ in nodes}:
            node_no = 1
            while (node := nodes[tree_no, node_no])["input_no"]:
                node_no = 2 * node_no + (inputs[node["input_no"]] >= node["cut"])
            margin += node["leaf_value"]
        raw_score = 1 / (1 + math.exp(-margin))
        return raw_score, np.interp(
            raw_score, *pd.DataFrame(bundle["knots"]).to_numpy().T
        )

    return score_application


def test_csv_scoring_writes_scores_and_rejected_lines(spark, tiny_dir, tmp_path, score):
    applications = load(tiny_dir, "application_train").to_pylist()[:20]
    with open(tmp_path / "in.csv", "w") as file:
        writer = csv.DictWriter(file, sorted(applications[0]))
        writer.writeheader()
        # The unparseable target and the truncated line are synthetic test data.
        writer.writerows(
            application | {"target": "unknown"} for application in applications
        )
        file.write("0.1,0.2")
    paths = {"input_path": f"{tmp_path}/in.csv", "output_path": f"{tmp_path}/out"}
    score_with_trained_model(spark, tiny_dir, **paths)
    scored, rejected = (
        pd.concat(map(pd.read_csv, tmp_path.glob(f"{name}/*.csv")))
        for name in ("out", "out_rejected")
    )
    expected = [score(application)[1] for application in applications]
    assert list(scored.sort_values("line_id")["probability_default"]) == pytest.approx(
        expected
    )
    assert rejected[["line_no", "reason"]].values.tolist() == [[22, "bad_shape"]]


def test_reads_latest_bundle_and_allows_null_threshold(spark, tiny_dir, bundle):
    latest = bundle | {"bundle_id": bundle["bundle_id"] + 1, "threshold": None}
    table = pa.Table.from_pylist(
        [latest, bundle], load(tiny_dir, "trained_bundle").schema
    )
    assert "threshold" not in read_bundle(spark.createDataFrame(table)).metadata


def test_each_file_is_parsed_with_its_own_header(spark):
    # The malformed lines are synthetic test data.
    files = {
        "a": [
            "SK_ID_CURR,Target,name_contract_type",
            "1,0,Cash",
            "2,7,Cash",
            ",1,x",
            "3,0",
            "",
        ],
        "b": ['name_contract_type,note,"sk_id_curr"', '"a,b",NA,4', "x,y,4.5"],
        "c": ["sk_id_curr,target", "5,1"],
    }
    rows = [
        (0, name, n, line) for name in files for n, line in enumerate(files[name], 1)
    ]
    lines = create_small_df(
        spark, rows, "line_id bigint, file_name string, line_no int, line string"
    )
    actual = sorted(classify_forms(lines, DELIVERED_APPLICATION[:3]).collect())
    statuses = [
        "ok",
        "bad_target",
        "no_id",
        "bad_shape",
        "ok",
        "bad_number",
        "bad_header",
    ]
    assert [row.status for row in actual] == statuses
    assert [row[-3:] for row in actual if row.status == "ok"] == [
        (1, 0, "Cash"),
        (4, None, "a,b"),
    ]


def test_line_numbers_are_consecutive_across_partitions(spark, tmp_path):
    (tmp_path / "long.csv").write_text("\n".join(map(str, range(1, 3001))))
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "3000"):
        lines = read_lines(spark, str(tmp_path))
    assert lines.rdd.getNumPartitions() > 3
    assert lines.where("line_no = int(line)").count() == 3000
