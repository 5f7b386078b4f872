"""DuckDB SQL fragments for the lake's price, JSON and payload parsing rules, shared by the reference queries."""


def price(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"""


def normalize_text(text: str) -> str:
    return f"nfc_normalize(lower(trim({text}, ' ')))"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def stamp(timestamp: str) -> str:
    return f"replace(strftime({to_utc(timestamp)}, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')"


def parse_strict_json(text: str) -> str:
    """Return SQL parsing `text` as JSON, or null. Rejects trailing commas and NaN variants that DuckDB accepts."""
    outside_strings = (
        rf"""regexp_replace({text}, '"([^"\\]|\\.)*"|NaN|Infinity', '0', 'g')"""
    )
    lenient_pattern = r"(?i),\s*[\]}]|nan|inf|[^e]\+"
    return f"CASE WHEN json_valid({text}) AND NOT regexp_matches({outside_strings}, '{lenient_pattern}') THEN {text}::JSON END"


def _extract_typed_field(name: str, json_types: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{name}') IN ({json_types}) THEN doc ->> '$.{name}' END"


# The known fields of the JSON object `doc`.
LISTING_FIELDS = f"""
    try_cast({_extract_typed_field("laptop_ID", "'BIGINT', 'UBIGINT'")} AS BIGINT) AS laptop_id,
    {_extract_typed_field("Company", "'VARCHAR'")} AS company,
    {_extract_typed_field("OpSys", "'VARCHAR'")} AS opsys,
    {_extract_typed_field("processed_at", "'VARCHAR'")} AS processed_at,
    {price("(doc ->> '$.Price_euros')")} AS price,
    coalesce(doc ->> '$.Company', 'None') AS brand_key"""


def decode_records(records: str) -> str:
    """Return a subquery that decodes data_b64 in `records`, adding error_type, result and the payload fields."""
    return f"""(
        SELECT *, if(error_type IS NULL, 'Ok', 'ProcessingFailed') AS result, {LISTING_FIELDS}
        FROM (
            SELECT *, CASE WHEN bytes IS NULL THEN 'invalid_base64' WHEN payload IS NULL THEN 'invalid_utf8'
                           WHEN doc IS NULL THEN 'invalid_json'
                           WHEN json_type(doc) <> 'OBJECT' THEN 'not_an_object' END AS error_type
            FROM (
                SELECT *, {parse_strict_json("payload")} AS doc
                FROM (
                    SELECT *, try(decode(bytes)) AS payload
                    FROM (
                        SELECT *, try(from_base64(regexp_replace(data_b64, '{_NON_BASE64_ASCII_PATTERN}', '', 'g'))) AS bytes
                        FROM {records}
                    )
                )
            )
        )
    )"""


_NON_BASE64_ASCII_PATTERN = r"[^A-Za-z0-9+/=[:^ascii:]]"

LISTINGS = f"(SELECT *, {price('price_euros')} AS price FROM laptops_json)"

RECORDS = decode_records("stream_records")
VALID_RECORDS = f"(FROM {RECORDS} WHERE error_type IS NULL)"
REPLAYED_RECORDS = decode_records("""(
    SELECT record_id, count(*) AS filings,
           first(data_b64 ORDER BY failed_at DESC, data_b64 DESC NULLS LAST) AS data_b64
    FROM error_records GROUP BY record_id
)""")

LINES = f"""(
    SELECT *, {LISTING_FIELDS}
    FROM (
        SELECT *, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS doc
        FROM (SELECT *, {parse_strict_json("line_text")} AS parsed FROM raw_lines)
    )
)"""
OBJECT_LINES = f"(FROM {LINES} WHERE doc IS NOT NULL)"

IMPORTED_OBJECTS = f"""(
    FROM (SELECT (object_id, line_no) AS line, processing_date, {parse_strict_json("line_text")} AS doc FROM imported_lines)
    WHERE json_type(doc) = 'OBJECT'
)"""

# Each imported line's keys that match a report field, ignoring case. `fit` is the last value, if valid for the field.
IMPORTED_FIELDS = f"""(
    SELECT DISTINCT ON (line, member.key) line, field_name, member.key AS spelling,
           CASE WHEN field_name = 'Price_euros' THEN ({price("(member.value ->> '$')")})::VARCHAR
                WHEN field_name <> 'laptop_ID' THEN if(member.type = 'VARCHAR', member.value ->> '$', NULL)
                WHEN member.type IN ('BIGINT', 'UBIGINT') THEN try_cast(member.value::VARCHAR AS BIGINT)::VARCHAR
           END AS fit
    FROM {IMPORTED_OBJECTS}, json_each(doc) member,
         unnest(['laptop_ID', 'Company', 'OpSys', 'Price_euros']) names(field_name)
    WHERE lower(member.key) = lower(field_name) AND strlen(member.key) = strlen(field_name)
    ORDER BY member.id DESC
)"""

UPLOADS = f"""(
    SELECT *, CASE WHEN json_type(parsed) = 'ARRAY' THEN json_extract(parsed, '$[*]') END AS elements
    FROM (SELECT *, {parse_strict_json("json_text")} AS parsed FROM listing_files)
)"""
UPLOADED_LISTINGS = f"""(
    SELECT *, {LISTING_FIELDS}
    FROM (
        SELECT file_id, uploaded_at, unnest(elements) AS doc, generate_subscripts(elements, 1)::INT AS element_no
        FROM {UPLOADS}
    )
    WHERE json_type(doc) = 'OBJECT'
)"""

BRAND_METRICS = "count(laptop_id) AS total_modelos, avg(price) AS precio_promedio, max(price) AS precio_mas_alto"
OPSYS_METRICS = """count(laptop_id) AS cantidad_dispositivos, avg(price) AS coste_promedio,
    min(price) AS coste_minimo, max(price) AS coste_maximo"""
