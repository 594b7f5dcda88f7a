"""DuckDB SQL equivalents of the ETL jobs, plus the cleaning rules shared with other queries."""

from cardworth.schema import COLOURS, CORE_FIELDS, FEATURES, VALUATION_DATE

CORE = ", ".join(CORE_FIELDS)

PRICE = r"""CASE WHEN regexp_full_match(prices.usd, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
    AND isfinite(TRY_CAST(prices.usd AS DOUBLE)) THEN TRY_CAST(prices.usd AS DOUBLE) END"""

RELEASE_DATE = """CASE WHEN regexp_full_match(released_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    THEN TRY_CAST(released_at AS DATE) END"""


def parse_digits_sql(column: str) -> str:
    """Return a SQL expression that casts a digits-only string to an integer and anything else to null."""
    return f"CASE WHEN regexp_full_match({column}, '[0-9]+') THEN TRY_CAST({column} AS INTEGER) END"


_DEVOTIONS = ", ".join(
    f"coalesce(len(string_split(mana_cost, '{{{colour}}}')) - 1, 0)::INTEGER AS devotion_{colour}"
    for colour in COLOURS
)

GOLD_FIELDS = f"""card_id, {CORE}, {PRICE} AS price_usd,
    coalesce({parse_digits_sql("power")}, 0) AS power_num, coalesce({parse_digits_sql("toughness")}, 0) AS toughness_num,
    {_DEVOTIONS},
    (DATE '{VALUATION_DATE}' - {RELEASE_DATE})::INTEGER AS days_since_release,
    coalesce(contains(type_line, 'Creature'), false)::INTEGER AS is_creature"""

ALL_CARDS = f"SELECT {GOLD_FIELDS} FROM cards"

GOLD_TABLE = f"SELECT * FROM ({ALL_CARDS}) WHERE price_usd IS NOT NULL"

_FILES = r"""
SELECT *, CASE WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'blank'
               WHEN NOT json_valid(body) THEN 'malformed'
               WHEN regexp_matches(body, '^\s*\[') THEN 'ok'
               ELSE 'not_array' END AS status
FROM bulk_files"""

_ELEMENTS = f"""
SELECT file_id, bulk_type, landed_at, unnest(elements) AS element, unnest(range(len(elements)))::INTEGER AS record_no
FROM (SELECT *, json_extract(CASE WHEN status = 'ok' THEN body END, '$[*]') AS elements FROM ({_FILES}))"""

_RECORD_FIELDS = ", ".join(
    f"(element ->> '{name}')::{data_type} AS {name}"
    for name, data_type in CORE_FIELDS.items()
)

RECORDS = f"""
SELECT file_id, bulk_type, landed_at, record_no, (element ->> 'card_id')::BIGINT AS card_id, {_RECORD_FIELDS},
       struct_pack(usd := element ->> '$.prices.usd') AS prices
FROM ({_ELEMENTS})"""

JSON_ARRAY_SCAN = f"SELECT file_id, record_no, card_id, {CORE}, prices.usd AS price_text FROM ({RECORDS})"

GOLD_ETL = f"""
SELECT * FROM (
    SELECT bulk_type, file_id, {GOLD_FIELDS} FROM ({RECORDS}) WHERE card_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bulk_type, card_id
                               ORDER BY landed_at DESC, file_id DESC, record_no DESC) = 1
) WHERE price_usd IS NOT NULL"""

BULK_FILE_AUDIT = f"""
WITH counts AS (SELECT file_id, count(*) AS n_records, count({PRICE}) AS n_priced FROM ({RECORDS}) GROUP BY file_id)
SELECT file_id, bulk_type, status, coalesce(strlen(body), 0) AS n_bytes,
       coalesce(n_records, 0) AS n_records, coalesce(n_priced, 0) AS n_priced,
       CASE WHEN status = 'ok' THEN nullif(min(file_id) OVER (PARTITION BY body), file_id) END AS copy_of
FROM ({_FILES}) LEFT JOIN counts USING (file_id)"""

JSON_SCHEMA_PROFILE = f"""
WITH RECURSIVE fields (file_id, record_no, field_path, content) AS (
    SELECT file_id, record_no, NULL::VARCHAR, element FROM ({_ELEMENTS})
    UNION ALL
    SELECT file_id, record_no, concat_ws('.', field_path, member), json_extract(content, '$."' || member || '"')
    FROM (SELECT *, unnest(json_keys(content)) AS member FROM fields WHERE json_type(content) = 'OBJECT')
), counts AS (
    SELECT field_path,
           CASE WHEN json_type(content) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN json_type(content) = 'VARCHAR' THEN 'string'
                ELSE lower(coalesce(json_type(content), 'NULL')) END AS json_type,
           count(DISTINCT (file_id, record_no)) AS n_records, count(DISTINCT file_id) AS n_files
    FROM fields WHERE field_path IS NOT NULL GROUP BY ALL
)
SELECT *, count(nullif(json_type, 'null')) OVER (PARTITION BY field_path) > 1 AS mixed FROM counts"""

NEWEST_FETCHES = """
SELECT *, count(DISTINCT fetch_id) OVER (PARTITION BY card_id) AS n_fetches
FROM card_refreshes WHERE card_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY fetched_at DESC, fetch_id DESC) = 1"""

GOLD_UPSERT = f"""
WITH newest AS ({NEWEST_FETCHES})
SELECT * FROM (
    SELECT {GOLD_FIELDS}, fetch_id FROM newest
    UNION ALL
    SELECT {GOLD_FIELDS}, NULL FROM cards ANTI JOIN newest USING (card_id)
) WHERE price_usd IS NOT NULL"""

_ISSUES = {
    "price_missing": ("NULL", "prices.usd IS NULL"),
    "price_unreadable": ("prices.usd", f"prices.usd IS NOT NULL AND {PRICE} IS NULL"),
    "price_negative": ("prices.usd", f"{PRICE} < 0"),
    "power_zeroed": (
        "power",
        f"power IS NOT NULL AND {parse_digits_sql('power')} IS NULL",
    ),
    "toughness_zeroed": (
        "toughness",
        f"toughness IS NOT NULL AND {parse_digits_sql('toughness')} IS NULL",
    ),
    "date_missing": ("NULL", "released_at IS NULL"),
    "date_unreadable": (
        "released_at",
        f"released_at IS NOT NULL AND {RELEASE_DATE} IS NULL",
    ),
    "cmc_missing": ("NULL", "cmc IS NULL OR NOT isfinite(cmc)"),
}

CLEANING_AUDIT = "\nUNION ALL\n".join(
    f"""SELECT card_id, '{issue}' AS issue, {value}::VARCHAR AS raw_value,
        '{issue}' IN ('price_missing', 'price_unreadable') AS dropped FROM cards WHERE {condition}"""
    for issue, (value, condition) in _ISSUES.items()
)

TABLE_LOAD = f"""
SELECT unnest(['parquet', 'json']) AS source_format, card_id, {", ".join(FEATURES)}, price_usd FROM ({GOLD_TABLE})"""
