"""DuckDB SQL fragments shared by the reference queries.

Most queries have a matching constant with equivalent SQL over the exported tables. The jobs never run
this SQL; it is an independent reference implementation that the tests compare their results against.
"""

BAR_COLUMNS = "ticker, date, open, high, low, close, volume"
NEWEST_FIRST = "msg_offset DESC, msg_partition DESC"
YEAR_MONTH = "nullif(regexp_extract(date, '[0-9]{4}-[0-9]{2}'), '')"
IS_VALID_DATE = "(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(date AS DATE) IS NOT NULL)"
HAS_CLOSE = "isfinite(close) AND close > 0"
IS_BAR = f"ticker IS NOT NULL AND {IS_VALID_DATE} AND {HAS_CLOSE}"
HAS_INPUTS = (
    "ticker IS NOT NULL AND isfinite(open) AND isfinite(high) AND isfinite(low)"
)
IS_TRAINABLE = f"{HAS_INPUTS} AND isfinite(close)"

DAILY_BARS = f"""
    SELECT * FROM quote_store WHERE {IS_BAR}
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY _id DESC) = 1
"""


def latest_per_key_sql(table: str, key: str, where: str = "true") -> str:
    return f"""
        SELECT * FROM {table} WHERE {key} IS NOT NULL AND {where}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {NEWEST_FIRST}) = 1
    """


def _leading_varint_sql(hex_expr: str) -> str:
    return f"nullif(regexp_extract({hex_expr}, '^([89A-F].){{0,9}}[0-7].'), '')"


def _decode_varint_sql(varint_expr: str) -> str:
    shifted_bits = f"(('0x' || {varint_expr}[2 * i + 1 : 2 * i + 2])::INT % 128)::HUGEINT << (7 * i)"
    return f"list_sum([{shifted_bits} FOR i IN range(length({varint_expr}) // 2)])"


def _decode_topic_sql(table: str, **field_types: str) -> str:
    """Build SQL that decodes a raw topic's Avro values from hex, adding their fields and a failure ``reason``."""
    columns = ", ".join(
        f"CASE WHEN reason IS NULL THEN found[list_position(names, '{name.upper()}')].{field_type} END AS {name}"
        for name, field_type in field_types.items()
    )
    return f"""
        WITH RECURSIVE layouts AS (
            SELECT schema_id::BIGINT AS schema_id, definition ->> '$.fields[*].name' AS names,
                   (definition -> '$.fields[*].type')::VARCHAR[][] AS unions
            FROM writer_schemas
        ), framed AS (
            SELECT *, CASE WHEN octet_length(msg_value) >= 5 AND hex(msg_value[1:1]) = '00'
                           THEN ('0x' || hex(msg_value[2:5]))::BIGINT END AS schema_id
            FROM {table}
        ), walk AS (
            SELECT DISTINCT msg_partition, msg_offset, unions, hex(msg_value)[11:] AS rest,
                   []::STRUCT(text VARCHAR, whole BIGINT, price DOUBLE)[] AS found
            FROM framed JOIN layouts USING (schema_id)
            UNION ALL
            SELECT msg_partition, msg_offset, unions[2:], payload[size::BIGINT + 1:], list_append(found, {{
                'text': CASE kind WHEN 'string' THEN decode(unhex(payload[length(head) + 1 : size::BIGINT])) END,
                'whole': CASE kind WHEN 'long' THEN signed::BIGINT END,
                'price': CASE kind WHEN 'double' THEN unhex(
                    array_to_string([payload[i : i + 1] FOR i IN range(15, 0, -2)], ''))::BIT::DOUBLE END}})
            FROM (
                SELECT *, {_decode_varint_sql("head")} AS coded,
                       CASE WHEN coded % 2 = 0 THEN coded // 2 ELSE -(coded + 1) // 2 END AS signed,
                       CASE WHEN kind = 'null' THEN 0 WHEN kind = 'double' THEN 16
                            WHEN kind = 'long' THEN length(head)
                            WHEN kind = 'string' AND signed >= 0 THEN length(head) + 2 * signed END AS size
                FROM (
                    SELECT *, CASE {_decode_varint_sql("branch")} WHEN 0 THEN unions[1][1] WHEN 2 THEN unions[1][2] END AS kind,
                           rest[length(branch) + 1:] AS payload, {_leading_varint_sql("payload")} AS head
                    FROM (SELECT *, {_leading_varint_sql("rest")} AS branch FROM walk WHERE len(unions) > 0)))
            WHERE size <= length(payload)
        )
        SELECT framed.*, epoch_ms(epoch_us(msg_time) // 1000) AS event_time,
               CASE WHEN msg_value IS NULL THEN NULL WHEN schema_id IS NULL THEN 'bad_header'
                    WHEN names IS NULL THEN 'unknown_schema' WHEN found IS NULL THEN 'bad_body' END AS reason,
               {columns}
        FROM framed LEFT JOIN layouts USING (schema_id)
        LEFT JOIN (SELECT * EXCLUDE (unions) FROM walk WHERE len(unions) = 0) USING (msg_partition, msg_offset)
    """


QUOTE_RECORDS = _decode_topic_sql(
    "quote_topic",
    **dict.fromkeys(("stockid", "ticker", "date"), "text"),
    **dict.fromkeys(("open", "high", "low", "close"), "price"),
    volume="whole",
)
COMPANY_RECORDS = _decode_topic_sql(
    "company_topic", **dict.fromkeys(("companyid", "ticker", "name", "logo"), "text")
)
TOPIC_QUOTES = (
    f"SELECT * FROM ({QUOTE_RECORDS}) WHERE msg_value IS NOT NULL AND reason IS NULL"
)
TOPIC_COMPANIES = (
    f"SELECT * FROM ({COMPANY_RECORDS}) WHERE msg_value IS NOT NULL AND reason IS NULL"
)

INGESTED_STORE = f"""
    WITH winners AS ({latest_per_key_sql(f"({TOPIC_QUOTES})", "stockid", "date LIKE '%2023-06-2%'")})
    SELECT stockid AS _id, {BAR_COLUMNS} FROM winners
    UNION ALL
    SELECT _id, {BAR_COLUMNS} FROM quote_store ANTI JOIN winners ON _id = stockid
"""


def training_month_sql(table: str = "quote_store") -> str:
    return f"SELECT 0 AS fit, * FROM {table} WHERE date LIKE '%2023-06%' AND {IS_TRAINABLE}"


def slope(l1: str = "0.24", l2: str = "0.06") -> str:
    """Build SQL for the univariate elastic net slope from correlation ``r`` and standard deviations ``sx``, ``sy``."""
    return f"CASE WHEN r <> 0 THEN sign(r) * greatest(abs(r) * sy - {l1}, 0) / (sx * (1 + {l2} / sy)) ELSE 0 END"


def model_ctes_sql(training_sql: str = training_month_sql()) -> str:
    """Build the CTEs, ending in ``model``, that train one model per ``fit`` value returned by ``training_sql``."""
    return f"""
        training AS ({training_sql}),
        totals AS (
            SELECT fit, count(*) AS n, avg(close) AS my, stddev_pop(close) AS sy,
                   max(ticker) AS last_ticker, max(date) AS last_date
            FROM training GROUP BY fit
        ), entries AS (
            SELECT *, unnest([0, 1, 2, 3, 4]) AS block, unnest([1, 1, open, high, low]) AS x,
                   unnest(['ticker=' || nullif(ticker, last_ticker), 'date=' || nullif(date, last_date),
                           'open', 'high', 'low']) AS feature
            FROM training JOIN totals USING (fit)
        ), dimensions AS (
            SELECT fit, feature, n, my, sy, sum(x) / n AS mx,
                   (row_number() OVER (PARTITION BY fit ORDER BY block, feature) - 1)::INT AS dimension,
                   CASE WHEN block < 2 THEN sqrt(mx * (1 - mx)) ELSE stddev_pop(x) END AS sx,
                   CASE WHEN n > 1 THEN sx * sqrt(n / (n - 1)) ELSE 0 END AS std_dev,
                   CASE WHEN block < 2 THEN sum(close - my) / n ELSE covar_pop(x, close) END
                       / nullif(sx * sy, 0) AS r
            FROM entries WHERE feature IS NOT NULL GROUP BY fit, block, feature, n, my, sy
        ), model AS (
            SELECT *, {slope()} AS slope FROM dimensions
            QUALIFY row_number() OVER (PARTITION BY fit ORDER BY round(abs(coalesce(r, 0)), 12) DESC, dimension) = 1
        )
    """


# Expressions for the selected feature's value and the prediction. Both expect a quote joined to its ``model`` row.
SELECTED_VALUE = """
    CASE feature WHEN 'open' THEN open WHEN 'high' THEN high WHEN 'low' THEN low
         ELSE (feature IN ('ticker=' || ticker, 'date=' || date))::DOUBLE END
"""
PREDICTION = f"my + slope * ({SELECTED_VALUE} - mx)"
