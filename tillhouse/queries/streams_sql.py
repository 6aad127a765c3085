"""Expected output of the streaming queries, in DuckDB SQL over views named after the dataset's tables."""

from tillhouse.queries.silver_sql import SILVER_PRODUCTS, utc_timestamp_sql


def _json_string_sql(name: str) -> str:
    return f"json_extract_string(body, '$.{name}')"


def _json_number_sql(
    name: str, data_type: str, json_types: str = "'BIGINT', 'UBIGINT'"
) -> str:
    return f"CASE WHEN json_type(body, '$.{name}') IN ({json_types}) THEN TRY_CAST({_json_string_sql(name)} AS {data_type}) END"


_FIELDS = """event_id, event_type, event_ts, order_id, customer_id, city, product_id, quantity, order_amount,
             payment_method"""
_KNOWN_TYPES = (
    "['order_placed', 'payment_received', 'order_shipped', 'order_cancelled']"
)

# ``silver`` holds the deduplicated events of an uninterrupted stream.
# ``in_time`` holds the messages that are not dropped by the watermark when the stream is restarted.
EVENTS = f"""
    WITH messages AS (
        SELECT decode(msg_key) AS msg_key, decode(msg_value) AS msg_value, topic, msg_partition, msg_offset,
               {utc_timestamp_sql("msg_timestamp")}
        FROM order_messages),
    parsed AS MATERIALIZED (
        SELECT *, msg_timestamp < TIMESTAMP '2026-06-29 12:00:00' AS first_run,
               {_json_string_sql("event_id")} AS event_id, {_json_string_sql("event_type")} AS event_type,
               date_trunc('millisecond', TRY_CAST({_json_string_sql("event_ts")} AS TIMESTAMP)) AS event_ts,
               {_json_number_sql("order_id", "BIGINT")} AS order_id, {_json_number_sql("customer_id", "BIGINT")} AS customer_id,
               {_json_string_sql("city")} AS city, {_json_number_sql("product_id", "BIGINT")} AS product_id,
               {_json_number_sql("quantity", "INTEGER")} AS quantity,
               {_json_number_sql("order_amount", "DOUBLE", "'BIGINT', 'UBIGINT', 'DOUBLE'")} AS order_amount,
               {_json_string_sql("payment_method")} AS payment_method
        FROM (SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value END AS body FROM messages)),
    silver AS (SELECT DISTINCT ON (event_id) {_FIELDS} FROM parsed),
    in_time AS (
        SELECT * FROM parsed
        WHERE first_run
           OR COALESCE(event_ts > (SELECT max(event_ts) FROM parsed WHERE first_run) - INTERVAL 10 MINUTE, true))"""

_IS_COUNTED = (
    "event_type = 'payment_received' AND event_id IS NOT NULL AND event_ts IS NOT NULL"
)


def _revenue_windows_sql(events: str) -> str:
    payments_sql = f"{events} WHERE {_IS_COUNTED}"
    return f"""
        SELECT time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start, window_start + INTERVAL 5 MINUTE AS window_end,
               count(*) AS orders_paid, sum(order_amount) AS revenue
        FROM {payments_sql} GROUP BY 1
        HAVING window_start + INTERVAL 15 MINUTE <= (SELECT max(event_ts) FROM {payments_sql})"""


_COMPLETE_WINDOWS = _revenue_windows_sql("silver")
_RESTARTED_WINDOWS = _revenue_windows_sql(
    "(SELECT DISTINCT ON (event_id) * FROM in_time)"
)

STREAM_BRONZE_INGEST = f"{EVENTS} SELECT * FROM messages"
PARSE_ORDER_EVENTS = f"{EVENTS} SELECT {_FIELDS} FROM parsed"
STREAM_SILVER_EVENTS = f"{EVENTS} SELECT * FROM silver"
STREAM_MEDALLION_RUN = EVENTS + _COMPLETE_WINDOWS
STREAM_RESTART_RESUME = EVENTS + _RESTARTED_WINDOWS
STREAM_CONTINUOUS_RUN = STREAM_MEDALLION_RUN
LATEST_REVENUE_WINDOWS = f"{STREAM_MEDALLION_RUN} ORDER BY window_start DESC LIMIT 12"
EVENTS_BY_TYPE = f"{EVENTS} SELECT event_type, count(*) AS events FROM silver GROUP BY 1 ORDER BY 1 NULLS FIRST"

EVENT_TIME_SPAN = f"""{EVENTS}
    SELECT min(event_ts) AS first_event, max(event_ts) AS latest_event, count(*) AS total_events,
           (SELECT count(*) FROM messages) AS total_messages
    FROM silver"""

LATE_WINDOW_REPAIR = f"""{EVENTS}
    SELECT c.*, COALESCE(s.orders_paid, 0) AS streamed_orders, c.orders_paid - streamed_orders AS recovered_orders
    FROM ({_COMPLETE_WINDOWS}) c LEFT JOIN ({_RESTARTED_WINDOWS}) s USING (window_start)
    WHERE c.orders_paid IS DISTINCT FROM s.orders_paid"""

REVENUE_CHANGE_ALERTS = f"""{EVENTS},
    closed AS ({_COMPLETE_WINDOWS}),
    slots AS (
        SELECT window_start, COALESCE(revenue::DECIMAL(38, 2), 0) AS revenue
        FROM (
            SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 5 MINUTE)) AS window_start
            FROM closed)
        LEFT JOIN closed USING (window_start)),
    judged AS (
        SELECT *, sum(revenue) OVER hour_before AS previous_hour_revenue, count(*) OVER hour_before AS predecessors
        FROM slots WINDOW hour_before AS (ORDER BY window_start ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING))
    SELECT window_start,
           CASE WHEN 6 * revenue > previous_hour_revenue THEN 'spike'
                WHEN 24 * revenue < previous_hour_revenue THEN 'drop' END AS direction,
           revenue, previous_hour_revenue
    FROM judged WHERE predecessors = 12 AND previous_hour_revenue > 0 AND direction IS NOT NULL"""

DAILY_EVENT_SUMMARY = f"""{EVENTS}
    SELECT event_ts::DATE AS event_date, count(*) FILTER (WHERE event_type = 'order_placed') AS orders_placed,
           count(*) FILTER (WHERE event_type = 'payment_received') AS orders_paid,
           count(*) FILTER (WHERE event_type = 'order_cancelled') AS orders_cancelled,
           sum(CASE WHEN event_type = 'payment_received' THEN order_amount ELSE 0 END) AS revenue
    FROM silver GROUP BY 1"""

HOURLY_STREAM_OPS = DAILY_EVENT_SUMMARY

STREAM_TABLE_COUNTS = f"""{EVENTS}
    SELECT 'bronze' AS table_name, count(*) AS row_count FROM messages
    UNION ALL SELECT 'silver', count(*) FROM silver
    UNION ALL SELECT 'gold', count(*) FROM ({_COMPLETE_WINDOWS})"""


def _funnel_stage_count_sql(event_type: str) -> str:
    order_ids_sql = f"SELECT order_id FROM identified WHERE event_type = '{event_type}'"
    return f"count(*) FILTER (WHERE order_id IN ({order_ids_sql}))"


ORDER_FUNNEL_BY_CITY = f"""{EVENTS},
    identified AS (SELECT * FROM silver WHERE event_id IS NOT NULL AND order_id IS NOT NULL)
    SELECT city, count(*) AS placed, {_funnel_stage_count_sql("payment_received")} AS paid, {_funnel_stage_count_sql("order_shipped")} AS shipped,
           {_funnel_stage_count_sql("order_cancelled")} AS cancelled, {_funnel_stage_count_sql("payment_received")} / count(*) AS paid_share
    FROM (SELECT order_id, max(city) AS city FROM identified WHERE event_type = 'order_placed' GROUP BY order_id)
    GROUP BY city"""

FRESHNESS_GATE = f"""{EVENTS}
    SELECT check_time, count(DISTINCT event_id) AS fresh_events, fresh_events > 0 AS passed
    FROM generate_series(TIMESTAMP '2026-06-27', TIMESTAMP '2026-07-01 06:00:00', INTERVAL 1 HOUR) checks(check_time)
    LEFT JOIN parsed ON msg_timestamp <= check_time AND event_ts >= check_time - INTERVAL 2 HOUR
    GROUP BY check_time"""

TOPIC_DELIVERY_AUDIT = f"""{EVENTS}
    SELECT topic, msg_partition, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
           last_offset - first_offset + 1 - count(DISTINCT msg_offset) AS missing_offsets,
           count(*) - count(event_id) AS without_id, count(event_id) - count(DISTINCT event_id) AS resent,
           count(*) FILTER (WHERE msg_timestamp > event_ts + INTERVAL 10 MINUTE) AS late,
           floor(max(epoch_us(msg_timestamp) - epoch_us(event_ts)) / 1000)::BIGINT AS max_delay_ms
    FROM parsed GROUP BY topic, msg_partition"""

STREAM_LATENESS_PROFILE = f"""{EVENTS},
    first_copies AS (
        SELECT DISTINCT ON (event_id) * FROM parsed
        WHERE event_id IS NOT NULL AND event_ts IS NOT NULL ORDER BY msg_timestamp)
    SELECT lateness_minutes, count(event_id) AS late_events,
           late_events / NULLIF((SELECT count(*) FROM first_copies), 0) AS late_share,
           COALESCE(sum(order_amount) FILTER (WHERE event_type = 'payment_received'), 0) AS late_revenue
    FROM unnest([1, 2, 5, 10, 30, 60, 180]) bounds(lateness_minutes)
    LEFT JOIN first_copies ON msg_timestamp > event_ts + to_minutes(lateness_minutes)
    GROUP BY lateness_minutes"""

STREAM_OUTAGES = f"""{EVENTS}
    SELECT topic, lag(msg_timestamp) OVER (PARTITION BY topic ORDER BY msg_timestamp) AS silent_from,
           msg_timestamp AS silent_until, (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds
    FROM messages QUALIFY silent_until > silent_from + INTERVAL 30 MINUTE"""

REVENUE_WINDOW_RECONCILIATION = f"""{EVENTS}
    SELECT event_ts::DATE AS event_date, count(*) AS payments, count(window_start) AS in_windows,
           payments - in_windows AS waiting, 0::BIGINT AS unexplained
    FROM silver LEFT JOIN ({_COMPLETE_WINDOWS}) ON window_start = time_bucket(INTERVAL 5 MINUTE, event_ts)
    WHERE {_IS_COUNTED} GROUP BY 1"""

STREAM_DEDUP_BOUNDED = f"""{EVENTS},
    usable AS (SELECT * FROM parsed WHERE event_id IS NOT NULL AND event_ts IS NOT NULL)
    SELECT DISTINCT {_FIELDS} FROM usable
    WHERE first_run
       OR COALESCE(event_ts > (SELECT max(event_ts) FROM usable WHERE first_run) - INTERVAL 10 MINUTE, true)"""

STREAM_EVENT_QUARANTINE = f"""{EVENTS}
    SELECT topic, msg_partition, msg_offset,
           CASE WHEN event_id IS NULL THEN 'no_event_id'
                WHEN event_ts IS NULL THEN 'bad_time'
                WHEN list_position({_KNOWN_TYPES}, event_type) IS NULL THEN 'unknown_type'
                WHEN order_id IS NULL THEN 'no_order_id'
                WHEN event_type = 'payment_received' AND COALESCE(order_amount < 0, true) THEN 'bad_amount'
           END AS reason,
           msg_value
    FROM parsed WHERE reason IS NOT NULL"""

STREAM_ORDER_ARRIVAL_RATE = f"""{EVENTS},
    placed AS (SELECT * FROM silver WHERE event_type = 'order_placed' AND event_ts IS NOT NULL)
    SELECT time_bucket(INTERVAL 5 MINUTE, event_ts) - to_minutes(back) AS window_start,
           window_start + INTERVAL 15 MINUTE AS window_end, city, count(*) AS orders_placed,
           COALESCE(sum(order_amount), 0) AS order_value
    FROM (SELECT *, unnest([0, 5, 10]) AS back FROM placed) GROUP BY 1, city
    HAVING window_start + INTERVAL 25 MINUTE <= (SELECT max(event_ts) FROM placed)"""

STREAM_ORDER_STATE = f"""{EVENTS}
    SELECT order_id, last(event_type ORDER BY event_ts, list_position({_KNOWN_TYPES}, event_type)) AS stage,
           min(event_ts) FILTER (WHERE event_type = 'order_placed') AS placed_at,
           min(event_ts) FILTER (WHERE event_type = 'payment_received') AS paid_at,
           min(event_ts) FILTER (WHERE event_type = 'order_shipped') AS shipped_at,
           min(event_ts) FILTER (WHERE event_type = 'order_cancelled') AS cancelled_at,
           count(*) AS events,
           COALESCE(sum(order_amount) FILTER (WHERE event_type = 'payment_received'), 0) AS paid_amount
    FROM silver
    WHERE event_id IS NOT NULL AND order_id IS NOT NULL AND event_ts IS NOT NULL
      AND list_contains({_KNOWN_TYPES}, event_type)
    GROUP BY order_id"""

STREAM_PAYMENT_MATCHING = f"""{EVENTS},
    usable AS (SELECT * FROM silver WHERE event_id IS NOT NULL AND order_id IS NOT NULL AND event_ts IS NOT NULL),
    placed AS (SELECT * FROM usable WHERE event_type = 'order_placed'),
    paid AS (SELECT * FROM usable WHERE event_type = 'payment_received')
    SELECT o.event_id AS placed_event_id, p.event_id AS payment_event_id, o.order_id, o.event_ts AS placed_at,
           p.event_ts AS paid_at, epoch_ms(p.event_ts) - epoch_ms(o.event_ts) AS wait_ms
    FROM placed o
    LEFT JOIN paid p ON p.order_id = o.order_id AND p.event_ts BETWEEN o.event_ts AND o.event_ts + INTERVAL 15 MINUTE
    WHERE p.event_id IS NOT NULL
       OR (o.event_ts + INTERVAL 25 MINUTE < (SELECT max(event_ts) FROM placed)
           AND o.event_ts + INTERVAL 25 MINUTE < (SELECT max(event_ts) FROM paid))"""

STREAM_CATEGORY_REVENUE = f"""{EVENTS}
    SELECT date_trunc('hour', event_ts) AS hour_start, category, count(*) AS orders_paid,
           COALESCE(sum(order_amount), 0) AS revenue
    FROM silver LEFT JOIN ({SILVER_PRODUCTS}) USING (product_id)
    WHERE event_type = 'payment_received' AND event_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY 1, 2"""

# The exact counts that ``approx_stream_top_products`` estimates.
PLACEMENTS_BY_PRODUCT = f"""{EVENTS}
    SELECT product_id, count(*) AS placements FROM silver
    WHERE event_type = 'order_placed' AND event_id IS NOT NULL AND product_id IS NOT NULL GROUP BY product_id"""
