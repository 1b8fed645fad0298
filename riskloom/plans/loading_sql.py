"""DuckDB SQL reference queries for :mod:`riskloom.plans.loading`."""

from __future__ import annotations

from riskloom.sources.csv_files import MISSING_TOKENS
from riskloom.sources.schemas import DELIVERED_APPLICATION

TOKEN_LIST = ", ".join(f"'{token}'" for token in MISSING_TOKENS)

_FIELD = '("(?:[^"]|"")*"|[^",]*)'
_RECORD = "^" + ",".join([_FIELD] * len(DELIVERED_APPLICATION)) + "$"
_NOTATIONS = {
    "int": "[+-]?[0-9]+",
    "bigint": "[+-]?[0-9]+",
    "double": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
    "string": "(?s).*",
}
_TYPES = {field.name: field.dataType.simpleString() for field in DELIVERED_APPLICATION}
_TYPED_FIELDS = ", ".join(
    f"if(regexp_full_match(texts[{n}], '{_NOTATIONS[dtype]}'), TRY_CAST(texts[{n}] AS {dtype}), NULL)"
    f" AS {name}"
    for n, (name, dtype) in enumerate(_TYPES.items(), start=1)
)
_UNREADABLE = " OR ".join(
    f"texts[{n}] IS NOT NULL AND {name} IS NULL"
    for n, name in enumerate(_TYPES, start=1)
)

CLASSIFIED_LINES = f"""(
WITH records AS (
    SELECT *, regexp_matches(line, '{_RECORD}') AS has_shape,
           regexp_extract(line, '{_RECORD}', {list(_TYPES)}) AS raw
    FROM application_lines WHERE line <> '' AND NOT starts_with(line, 'SK_ID_CURR,')),
unquoted AS (
    SELECT *, [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
               FOR f IN [{", ".join(f"raw.{name}" for name in _TYPES)}]] AS fields
    FROM records),
typed AS (
    SELECT *, {_TYPED_FIELDS}
    FROM (SELECT *, [if(f IN ({TOKEN_LIST}), NULL, f) FOR f IN fields] AS texts FROM unquoted))
SELECT *, CASE WHEN NOT has_shape THEN 'bad_shape' WHEN {_UNREADABLE} THEN 'bad_number'
               WHEN sk_id_curr IS NULL THEN 'no_id' WHEN target NOT IN (0, 1) THEN 'bad_target'
               ELSE 'ok' END AS status
FROM typed)"""

LOAD_APPLICATION_FILES = f"""
SELECT line_id, status, {", ".join(f"if(status = 'ok', {n}, NULL) AS {n}" for n in _TYPES)}
FROM {CLASSIFIED_LINES}"""
