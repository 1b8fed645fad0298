"""Generate dirty copies of the tables. All injected data quality issues are synthetic."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.sources.schemas import SCHEMAS
from tests.support import add_file, shuffle_and_split, load

NON_NULL_COLUMNS = {
    "application_train": ("sk_id_curr", "target"),
    "new_applications": ("submission_id", "submitted_at"),
    "application_lines": ("line_id", "file_name", "line_no"),
    "bureau": ("sk_id_bureau",),
    "bureau_balance": ("sk_id_bureau",),
    "previous_application": ("sk_id_prev", "sk_id_curr"),
    "installments_payments": ("sk_id_prev",),
    "pos_cash_balance": ("sk_id_prev",),
    "credit_card_balance": ("sk_id_prev",),
    "past_scores": ("sk_id_curr", "cohort"),
}
TABLES_ALLOWING_DUPLICATES = (
    "bureau",
    "bureau_balance",
    "installments_payments",
    "pos_cash_balance",
    "credit_card_balance",
)
EDGE_CASE_STRINGS = (
    "",
    " ",
    'it\'s "odd", ${no}\\',
    "zoë\n€𝄞",
    "Missing",
    "A B",
    "a_b",
)
# Per table: (column, replacement value, fraction of rows to overwrite).
OVERWRITES = {
    "application_train": (
        ("own_car_age", None, 1),
        ("commonarea_avg", 0.1, 1),
        ("cnt_children", 2, 1),
        ("flag_own_car", "Y", 1),
    ),
    "past_scores": (
        ("score", 0.29, 1 / 3),
        ("cohort", "Test", 0.002),
        ("target", 2, 0.01),
    ),
}


def write_dirty_tables(source_dir: str, out_dir: Path) -> None:
    """Copy the tables, injecting nulls, NaNs, edge-case strings, duplicate rows and key skew.

    One hot key gets about a third of the rows in each history table and in ``new_applications``.
    """
    rng = np.random.default_rng(7)

    def inject_value(
        table: pa.Table, col_name: str, value: object, fraction: float
    ) -> pa.Table:
        mask = rng.random(len(table)) < fraction
        column = table[col_name]
        updated_column = pc.if_else(mask, pa.scalar(value, column.type), column)
        return table.set_column(
            table.schema.get_field_index(col_name), col_name, updated_column
        )

    for table_name, non_null_cols in NON_NULL_COLUMNS.items():
        table = load(source_dir, table_name)
        if table_name in (
            *TABLES_ALLOWING_DUPLICATES,
            "previous_application",
            "new_applications",
        ):
            key_col = "sk_id_bureau" if table_name == "bureau_balance" else "sk_id_curr"
            table = inject_value(table, key_col, pc.min(table[key_col]).as_py(), 1 / 3)
        for col_name in (
            name for name in SCHEMAS[table_name].names if name not in non_null_cols
        ):
            edge_cases_by_type = {
                pa.float64(): [float("nan")],
                pa.string(): EDGE_CASE_STRINGS,
            }
            for value in edge_cases_by_type.get(table[col_name].type, []):
                table = inject_value(table, col_name, value, 0.01)
            table = inject_value(table, col_name, None, 0.04)
        for overwrite_args in OVERWRITES.get(table_name, ()):
            table = inject_value(table, *overwrite_args)
        if table_name in TABLES_ALLOWING_DUPLICATES:
            table = pa.concat_tables(
                [table, table.filter(rng.random(len(table)) < 0.05)]
            )
        for part in shuffle_and_split(table, 3):
            add_file(out_dir, table_name, part)
    for table_name in ("saved_model", "feature_glossary"):
        add_file(out_dir, table_name, load(source_dir, table_name))
