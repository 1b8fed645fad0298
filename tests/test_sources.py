"""Ingestion of CSV files and raw lines. All records, including malformed ones, are synthetic."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from riskloom.plans.loading import load_application_files, load_history_folders
from riskloom.runtime import create_small_df
from riskloom.sources.catalog import Tables
from riskloom.sources.csv_files import MISSING_TOKENS, read_csv, write_csv
from riskloom.sources.deliveries import classify_lines
from riskloom.sources.schemas import DELIVERED_APPLICATION, SCHEMAS
from riskloom.sources.store import Store
from tests.support import collect_by_key, session_setting

LINES_SCHEMA = "line_id bigint, file_name string, line_no int, line string"
SIMPLE_SCHEMA = (
    StructType().add("id", "long").add("amount", "double").add("note", "string")
)


def make_csv_record(**overrides: str) -> str:
    defaults = "7,0,Cash,F,School,1e5,2.5,.5,-9000,365243,NA,".split(",")
    return ",".join(
        (
            dict(zip(DELIVERED_APPLICATION.names, defaults, strict=True)) | overrides
        ).values()
    )


def classify(spark, lines):
    df = create_small_df(
        spark, ((n, "a.csv", n, line) for n, line in enumerate(lines)), LINES_SCHEMA
    )
    return collect_by_key(classify_lines(df), "line_id")


def test_each_line_gets_first_matching_status(spark):
    expected = {
        make_csv_record(): "ok",
        make_csv_record(target=""): "ok",
        make_csv_record(sk_id_curr='"+12"'): "ok",
        make_csv_record(organization_type='"' + 'x""' * 50_000 + '"'): "ok",
        make_csv_record() + ",": "bad_shape",
        "7,0": "bad_shape",
        " ": "bad_shape",
        make_csv_record(organization_type='"open'): "bad_shape",
        make_csv_record(organization_type='mid"dle'): "bad_shape",
        make_csv_record(organization_type='"closed"early'): "bad_shape",
        make_csv_record(amt_credit='"1,5"'): "bad_number",
        make_csv_record(amt_credit=" 1"): "bad_number",
        make_csv_record(amt_credit="1d"): "bad_number",
        make_csv_record(amt_credit="inf"): "bad_number",
        make_csv_record(days_birth="1.0"): "bad_number",
        make_csv_record(days_birth="2147483648"): "bad_number",
        make_csv_record(sk_id_curr="", amt_credit="x"): "bad_number",
        make_csv_record(sk_id_curr="null", target="2"): "no_id",
        make_csv_record(target="2"): "bad_target",
    }
    actual = classify(spark, expected)
    assert [actual[n].status for n in range(len(expected))] == list(expected.values())
    assert all(row.code_gender is None for row in actual.values() if row.status != "ok")


def test_fields_are_unquoted_but_never_trimmed(spark):
    line = make_csv_record(
        organization_type='"Smith, ""Sons"" "', code_gender=" NA", amt_annuity='"NaN"'
    )
    (row,) = classify(spark, [None, "", "SK_ID_CURR,TARGET", line]).values()
    assert (row.organization_type, row.code_gender) == ('Smith, "Sons" ', " NA")
    assert (row.amt_income_total, row.amt_annuity, row.days_employed) == (
        1e5,
        None,
        365243,
    )


def test_reloading_lines_is_idempotent(spark, tiny_dir, tmp_path):
    first_df, second_df = (
        load_application_files(spark, tiny_dir, str(tmp_path)) for _ in range(2)
    )
    assert collect_by_key(first_df, "line_id") == collect_by_key(second_df, "line_id")
    rejected_df = Store(spark, str(tmp_path)).table("rejected_lines").read()
    assert {"file_name", "line_no", "reason", "line"} <= set(rejected_df.columns)
    assert rejected_df.count() == second_df.where("status != 'ok'").count() > 0


def test_csv_round_trip_preserves_values_except_missing_tokens(spark, tmp_path):
    preserved = [
        " padded ",
        'a "quote", a comma',
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        "\n",
        '"',
    ]
    preserved += ["back\\", "zoë𝄞", "XNA", "#x", " ", '""', "nul\0", "tab\t"]
    rows = [
        (n, n / 7, note) for n, note in enumerate([*preserved, *MISSING_TOKENS, None])
    ]
    source_df = spark.createDataFrame(
        [*rows, (None, float("nan"), "na")], SIMPLE_SCHEMA
    )
    write_csv(source_df, f"{tmp_path}/t.csv")
    actual = collect_by_key(read_csv(spark, f"{tmp_path}/t.csv", SIMPLE_SCHEMA), "id")
    assert tuple(actual.pop(None)) == (None, None, "na")
    assert actual == {
        n: (n, amount, note if note in preserved else None) for n, amount, note in rows
    }


def test_read_csv_matches_columns_by_name_and_infers_extra_column_types(
    spark, tmp_path
):
    (tmp_path / "t.csv").write_text(
        "NOTE,Rooms,AMOUNT,ID,Street\nhi,3,1.5,12.0,Elm\nNA,,,4,7\n"
    )
    df = read_csv(spark, f"{tmp_path}/t.csv", SIMPLE_SCHEMA)
    assert df.columns == ["id", "amount", "note", "rooms", "street"]
    assert sorted(df.collect()) == [
        (4, None, None, None, "7"),
        (12, 1.5, "hi", 3.0, "Elm"),
    ]


def test_missing_or_invalid_csv_raises_descriptive_error(spark, tmp_path):
    (tmp_path / "narrow.csv").write_text("id,note\n1,a\n")
    (tmp_path / "wrong.csv").write_text("id,amount,note\n1,much,a\n")
    with pytest.raises(FileNotFoundError):
        read_csv(spark, f"{tmp_path}/absent.csv", SIMPLE_SCHEMA)
    with pytest.raises(ValueError, match="lacks the columns amount"):
        read_csv(spark, f"{tmp_path}/narrow.csv", SIMPLE_SCHEMA)
    with pytest.raises(PySparkException, match="amount takes double values, not much"):
        read_csv(spark, f"{tmp_path}/wrong.csv", SIMPLE_SCHEMA).collect()


def test_history_load_finds_feeds_by_name_and_overwrites_tables(spark, tmp_path):
    feeds_dir = str(tmp_path)
    out_dir = str(tmp_path / "out")
    csv_path = tmp_path / "Bureau_Balance.csv"
    for content in ("1,-1,C\n2,-2,X\n", "1,-3,NA\n"):
        csv_path.write_text(f"sk_id_bureau,months_balance,status\n{content}")
        totals = collect_by_key(
            load_history_folders(spark, feeds_dir, out_dir, ["bureau_balance"]),
            "column_name",
        )
    assert tuple(totals["status"]) == ("bureau_balance", "status", 1, 1, None, None, 0)
    assert Tables(spark, out_dir)["bureau_balance"].collect() == [(1, -3, None)]
    with pytest.raises(ValueError, match="Unknown history feeds"):
        load_history_folders(spark, feeds_dir, out_dir, ["weather"])
    with pytest.raises(FileNotFoundError, match="'bureau' is absent"):
        load_history_folders(spark, feeds_dir, out_dir)


def test_declared_schemas_match_tables(spark, tiny_dir):
    for name, df in Tables(spark, tiny_dir).many(*SCHEMAS).items():
        assert dict(df.dtypes) == {
            f.name: f.dataType.simpleString() for f in SCHEMAS[name]
        }


def test_feed_with_single_line_records_is_split_across_tasks(spark, tmp_path):
    records = "".join(f"{n},-1,C\n" for n in range(2000))
    (tmp_path / "bureau_balance.csv").write_text(
        f"SK_ID_BUREAU,MONTHS_BALANCE,STATUS\n{records}"
    )
    feeds = ["bureau_balance"]
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "5000"):
        load_history_folders(
            spark, str(tmp_path), f"{tmp_path}/out", feeds, single_line=feeds
        )
    stored_df = Tables(spark, f"{tmp_path}/out")["bureau_balance"]
    assert len(stored_df.inputFiles()) > 3 and stored_df.count() == 2000
