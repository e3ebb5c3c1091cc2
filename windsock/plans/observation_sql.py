"""DuckDB SQL for the observation rules, generated from the field table.

Used as an independent statement of what the validation jobs return: the
same rules written against DuckDB's JSON functions instead of Spark's.
"""

from __future__ import annotations

from windsock.functions.json import DECIMAL_TEXT, WHOLE_TEXT
from windsock.schema import OBSERVATION_FIELDS, RAW_PARTITIONS

NUMBER = "('UBIGINT', 'BIGINT', 'DOUBLE')"
# The reflected CRC-32 polynomial (IEEE, as in zip files), 0xEDB88320.
CRC32_POLYNOMIAL = 3988292384
CRC32_MASK = 4294967295


def _crc_bit(x: str) -> str:
    return f"xor({x} >> 1, {CRC32_POLYNOMIAL} * ({x} & 1))"


def crc_partitions_sql(keys: str, partitions: int) -> str:
    """Recursive CTEs ``_keys`` and ``_crc`` and a CTE ``routes(request_key,
    partition)``: CRC-32 of each key's UTF-8 bytes modulo ``partitions``,
    one byte per recursion step and eight bit steps per byte."""
    byte = "('0x' || substr(h, 2 * i - 1, 2))::UBIGINT"
    x = f"xor(crc, {byte})"
    for _ in range(8):
        x = _crc_bit(x)
    return (f"_keys AS (SELECT DISTINCT request_key, hex(encode(request_key)) AS h FROM ({keys}) WHERE request_key IS NOT NULL),\n"
            f"_crc AS (SELECT request_key, h, 1 AS i, {CRC32_MASK}::UBIGINT AS crc FROM _keys\n"
            f"         UNION ALL SELECT request_key, h, i + 1, {x} FROM _crc WHERE i <= length(h) // 2),\n"
            f"routes AS (SELECT request_key, (xor(crc, {CRC32_MASK}) % {partitions})::INTEGER AS partition\n"
            f"           FROM _crc WHERE i = length(h) // 2 + 1)")


def json_path(path: str) -> str:
    """A field-table path (``main.temp``, ``weather[0].main``) as a DuckDB JSON path."""
    return "'$." + path + "'"


def lenient_value(path: str, kind: str) -> str:
    """SQL for the member's accepted value, null when refused or missing."""
    t, x = f"json_type(v, {path})", f"json_extract(v, {path})"
    s = f"json_extract_string(v, {path})"
    if kind == "string":
        return f"CASE WHEN {t} = 'VARCHAR' THEN {s} END"
    if kind == "double":
        return (f"CASE WHEN {t} IN {NUMBER} THEN {x}::DOUBLE "
                f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '{DECIMAL_TEXT[1:-1]}') THEN try_cast({s} AS DOUBLE) END")
    return (f"CASE WHEN {t} IN ('UBIGINT', 'BIGINT') THEN try_cast({x} AS BIGINT) "
            f"WHEN {t} = 'DOUBLE' AND {x}::DOUBLE = floor({x}::DOUBLE) THEN try_cast({x}::DOUBLE AS BIGINT) "
            f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '{WHOLE_TEXT[1:-1]}') THEN try_cast({s} AS BIGINT) END")


def bad_fields(paths: dict[str, str]) -> str:
    """SQL for the sorted list of refused member names."""
    checks = []
    for f in OBSERVATION_FIELDS:
        path = paths[f.name]
        missing = f"(json_type(v, {path}) IS NULL OR json_type(v, {path}) = 'NULL')"
        refused = f"({lenient_value(path, f.kind)}) IS NULL"
        bad = f"({missing} AND {str(f.required).upper()}) OR (NOT {missing} AND {refused})"
        checks.append(f"CASE WHEN {bad} THEN '{f.name}' END")
    return "list_sort(list_filter([" + ", ".join(checks) + "], lambda x: x IS NOT NULL))"


def object_text(column: str) -> str:
    """SQL for the column's text when it is valid UTF-8 holding a JSON object."""
    text = f"try(decode({column}))" if column != "body" else column
    return (f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' "
            f"THEN {text} END END")


FLAT = {f.name: json_path(f.name) for f in OBSERVATION_FIELDS}
NESTED = {f.name: json_path(f.path) for f in OBSERVATION_FIELDS}

# Raw-topic messages breaking the rules, one row per distinct message.
INVALID_MESSAGES_SQL = f"""
WITH d AS (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", value FROM weather_messages),
m AS (SELECT topic, partition, "offset", octet_length(value)::INTEGER AS value_bytes,
             {object_text("value")} AS v FROM d),
c AS (SELECT *, CASE WHEN v IS NULL THEN [] ELSE {bad_fields(FLAT)} END AS bad_fields FROM m)
SELECT topic, partition, "offset", CASE WHEN v IS NULL THEN 'not_json' ELSE 'invalid' END AS reason,
       bad_fields, value_bytes
FROM c WHERE v IS NULL OR len(bad_fields) > 0
"""

_VERDICTS = f"""
WITH m AS (SELECT response_id, request_key, status, fetched_at,
                  CASE WHEN status = 200 THEN {object_text("body")} END AS v FROM responses),
c AS (SELECT *, CASE WHEN v IS NULL THEN [] ELSE {bad_fields(NESTED)} END AS bad FROM m),
r AS (SELECT *, CASE WHEN status IS DISTINCT FROM 200 THEN 'status' WHEN v IS NULL THEN 'not_json'
                     WHEN len(bad) > 0 THEN 'invalid' END AS reason FROM c)
"""

# Stored answers the ingest refuses, with the reason and faulty fields.
INGEST_REJECTS_SQL = _VERDICTS + """
SELECT response_id, request_key, status, reason,
       CASE WHEN reason = 'invalid' THEN bad ELSE []::VARCHAR[] END AS bad_fields
FROM r WHERE reason IS NOT NULL
"""

# Refused answers per UTC day, reason and faulty field.
REJECT_SUMMARY_SQL = INGEST_REJECTS_SQL.replace(
    "SELECT response_id, request_key, status, reason,", "SELECT response_id, fetched_at, reason,")
REJECT_SUMMARY_SQL = f"""
WITH x AS ({REJECT_SUMMARY_SQL}),
f AS (SELECT response_id, CAST(timezone('UTC', fetched_at) AS DATE) AS day, reason,
             unnest(CASE WHEN len(bad_fields) = 0 THEN [NULL::VARCHAR] ELSE bad_fields END) AS field FROM x)
SELECT day, reason, field, count(DISTINCT response_id) AS rejects FROM f GROUP BY ALL
"""

# The verdict of every stored answer.
ANSWER_VERDICTS_SQL = _VERDICTS + """
SELECT response_id, request_key, status, reason,
       CASE WHEN reason = 'invalid' THEN bad ELSE []::VARCHAR[] END AS bad_fields
FROM r
"""

# Each location's raw-topic partition.
ROUTE_BY_KEY_SQL = ("WITH RECURSIVE " + crc_partitions_sql("SELECT request_key FROM locations", RAW_PARTITIONS)
                    + "\nSELECT l.request_key, r.partition FROM locations l LEFT JOIN routes r USING (request_key)")

# Accepted answers as observations with their raw-topic partition.
INGEST_RESPONSES_SQL = (
    "WITH RECURSIVE " + crc_partitions_sql("SELECT request_key FROM responses", RAW_PARTITIONS) + ",\n"
    + _VERDICTS.strip().removeprefix("WITH ") + "\n"
    + "SELECT r.response_id, r.request_key, routes.partition,\n  "
    + ",\n  ".join(f"{lenient_value(NESTED[f.name], f.kind)} AS {f.name}" for f in OBSERVATION_FIELDS)
    + "\nFROM r LEFT JOIN routes USING (request_key) WHERE r.reason IS NULL")
