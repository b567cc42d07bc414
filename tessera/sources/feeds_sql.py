"""DuckDB SQL stating the expected typed scans and rejects of the CSV feeds."""

from pyspark.sql import types as T

from tessera.schemas import BRONZE, TABLE_ORDER, TEXT_WIDTH
from tessera.sources.feeds import FEEDS

_DUCK_TYPES = {T.LongType: "BIGINT", T.IntegerType: "INTEGER", T.DateType: "DATE",
               T.TimestampNTZType: "TIMESTAMP", T.StringType: "VARCHAR"}


def _duck_type(t) -> str:
    return _DUCK_TYPES[type(t)]


def _field(i: int) -> str:
    return f"NULLIF(fields[{i + 1}], '')"


def _field_error(i: int, f: T.StructField) -> str:
    v = _field(i)
    t = f.dataType
    if isinstance(t, (T.IntegerType, T.LongType)):
        ok = f"regexp_full_match({v}, '-?[0-9]+') AND TRY_CAST({v} AS {_duck_type(t)}) IS NOT NULL"
        msg = f"bad integer in {f.name}"
    elif isinstance(t, T.DateType):
        ok = f"regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST({v} AS DATE) IS NOT NULL"
        msg = f"bad date in {f.name}"
    elif isinstance(t, T.TimestampNTZType):
        ok = (f"regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
              f"AND TRY_CAST({v} AS TIMESTAMP) IS NOT NULL")
        msg = f"bad timestamp in {f.name}"
    else:
        ok = f"length({v}) <= {TEXT_WIDTH}"
        msg = f"text over {TEXT_WIDTH} characters in {f.name}"
    return f"WHEN {v} IS NOT NULL AND NOT ({ok}) THEN '{msg}'"


def _reason(table: str) -> str:
    schema = BRONZE[table]
    n = len(schema.fields)
    parts = [f"WHEN len(fields) <> {n} THEN 'field count ' || len(fields) || ', expected {n}'"]
    parts += [_field_error(i, f) for i, f in enumerate(schema.fields)]
    return "CASE " + " ".join(parts) + " END"


_TABLE = "CASE " + " ".join(
    f"WHEN contains(lower(file), '{feed}') THEN '{table}'" for feed, table in FEEDS.items()) + " END"

CLASSIFIED_LINES = f"""
SELECT *, CASE WHEN table_name IS NULL THEN 'ignored' WHEN line_no = 1 THEN 'header'
               WHEN body = '' THEN 'ignored' WHEN reason IS NOT NULL THEN 'rejected'
               ELSE 'loaded' END AS status
FROM (
  SELECT *, CASE {' '.join(f"WHEN table_name = '{t}' THEN {_reason(t)}" for t in TABLE_ORDER)}
            END AS reason
  FROM (SELECT *, string_split(body, ',') AS fields FROM (
          SELECT file, line_no, line, {_TABLE} AS table_name,
                 CASE WHEN suffix(line, chr(13)) THEN substring(line, 1, length(line) - 1)
                      ELSE line END AS body
          FROM feed_lines) a) b) c
"""


def typed_rows(table: str, with_position: bool) -> str:
    cols = ", ".join(f"CAST({_field(i)} AS {_duck_type(f.dataType)}) AS {f.name}"
                     for i, f in enumerate(BRONZE[table].fields))
    pos = "file, line_no, " if with_position else ""
    return (f"SELECT {pos}{cols} FROM ({CLASSIFIED_LINES}) x "
            f"WHERE table_name = '{table}' AND status = 'loaded'")


CSV_SCAN_CUSTOMERS = typed_rows("crm_cust_info", True)
CSV_SCAN_PRODUCTS = typed_rows("crm_prd_info", True)
CSV_SCAN_SALES = typed_rows("crm_sales_details", True)

CSV_REJECT_LINES = f"""
SELECT file, line_no, line, table_name, reason FROM ({CLASSIFIED_LINES}) x WHERE status = 'rejected'
"""

BRONZE_FROM_FEEDS = "WITH " + ",\n".join(
    f"{t} AS ({typed_rows(t, False)})" for t in TABLE_ORDER)
