"""DuckDB SQL fragments that restate the row rules independently of the Spark code.

Each job's expected result is stated in SQL built from these common table
expressions and compared, in the tests, with the Spark result over the same
input tables registered as views under their table names.  Weeks are computed
with ``time_bucket`` anchored on a Tuesday, so the SQL does not share the Spark
code's weekday arithmetic.
"""

# Instant denoted by an ISO 8601 text; no offset means UTC.
def instant_sql(column: str) -> str:
    return (f"try_cast(CASE WHEN regexp_matches({column}, '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$') "
            f"THEN {column} ELSE {column} || '+00:00' END AS TIMESTAMPTZ)")


def key_day_sql(column: str) -> str:
    """Day named by a key that reads exactly 'YYYY-MM-DD 00:00:00', else NULL."""
    return (f"CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} 00:00:00') "
            f"THEN try_cast(substr({column}, 1, 10) AS DATE) END")


CLEAN = "upper(trim({c}, ' \t'))"


def clean_sql(column: str) -> str:
    return CLEAN.format(c=column)


def tagged_raw_sql(table: str, days: int) -> str:
    """Every delivery of a raw feed with its day ``d``, cleaned code ``c`` and ``reason``."""
    day = key_day_sql("partition_date")
    code = clean_sql("static_partition")
    return f"""
    SELECT *, CASE
        WHEN d IS NULL THEN 'bad_key'
        WHEN c IS NULL OR c = '' THEN 'null_category'
        WHEN c NOT IN (SELECT category FROM categories WHERE category IS NOT NULL) THEN 'unknown_category'
        WHEN epoch_us({instant_sql('start_time')}) IS DISTINCT FROM epoch_us(CAST(d AS TIMESTAMP))
          OR epoch_us({instant_sql('end_time')}) IS DISTINCT FROM epoch_us(CAST(d + INTERVAL {days} DAY AS TIMESTAMP))
          THEN 'bad_bounds'
      END AS reason
    FROM (SELECT *, {day} AS d, {code} AS c FROM {table}) t
    """


def valid_raw_sql(table: str, days: int) -> str:
    return f"SELECT * FROM ({tagged_raw_sql(table, days)}) WHERE reason IS NULL"


def current_raw_sql(table: str, days: int, extra_where: str = "TRUE") -> str:
    """Current delivery per (d, c): latest loaded_at, then largest load_id."""
    return f"""
    SELECT * FROM ({valid_raw_sql(table, days)}) v WHERE {extra_where}
    QUALIFY row_number() OVER (PARTITION BY d, c ORDER BY loaded_at DESC, load_id DESC, value DESC NULLS LAST) = 1
    """


def key_text_sql(day: str) -> str:
    return f"strftime({day}, '%Y-%m-%d') || ' 00:00:00'"


def bound_text_sql(day: str) -> str:
    return f"strftime({day}, '%Y-%m-%d') || 'T00:00:00+00:00'"


def tuesday_sql(day: str) -> str:
    """Tuesday on or before a date, via time_bucket anchored on Tuesday 2024-01-02."""
    return f"CAST(time_bucket(INTERVAL 7 DAY, CAST({day} AS DATE), DATE '2024-01-02') AS DATE)"


CURRENT_DAILY = current_raw_sql("daily_raw", 1)
CURRENT_WEEKLY = current_raw_sql("weekly_raw", 7)

DAILY_GRID = f"""
    SELECT CAST(g AS DATE) AS d, category AS c FROM categories,
      generate_series(DATE '2025-05-01', DATE '2025-08-31', INTERVAL 1 DAY) s(g)
    WHERE category IS NOT NULL
"""
WEEKLY_GRID = f"""
    SELECT CAST(g AS DATE) AS d, category AS c FROM categories,
      generate_series(DATE '2025-05-06', DATE '2025-08-19', INTERVAL 7 DAY) s(g)
    WHERE category IS NOT NULL
"""

# Weekly mart from the current feeds: weekly rows drive, daily sums per Tuesday week.
WEEKLY_MART = f"""
    SELECT w.d, w.c, w.value AS weekly_value, CAST(s.daily_sum AS BIGINT) AS daily_sum
    FROM ({CURRENT_WEEKLY}) w
    LEFT JOIN (SELECT c, {tuesday_sql('d')} AS wk, sum(value) AS daily_sum
               FROM ({CURRENT_DAILY}) GROUP BY ALL) s
      ON s.c = w.c AND s.wk = w.d
"""

VALID_READINGS = f"""
    SELECT *, {clean_sql('category')} AS cc, CAST(timezone('UTC', event_time) AS DATE) AS day
    FROM readings
    WHERE {clean_sql('category')} IN (SELECT category FROM categories WHERE category IS NOT NULL)
      AND event_time IS NOT NULL
      AND event_time >= TIMESTAMPTZ '2025-05-01 00:00:00+00'
      AND event_time < TIMESTAMPTZ '2025-09-01 00:00:00+00'
"""

# Latest version per reading id; remaining ties prefer present values, field by field.
LATEST_READINGS = """
    SELECT * FROM readings
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at DESC, amount DESC NULLS LAST,
        category DESC NULLS LAST, event_time DESC NULLS LAST, feed DESC NULLS LAST, source DESC NULLS LAST) = 1
"""

CURRENT_READINGS = f"""
    SELECT *, {clean_sql('category')} AS cc, CAST(timezone('UTC', event_time) AS DATE) AS day
    FROM ({LATEST_READINGS}) r
    WHERE {clean_sql('category')} IN (SELECT category FROM categories WHERE category IS NOT NULL)
      AND event_time IS NOT NULL
      AND event_time >= TIMESTAMPTZ '2025-05-01 00:00:00+00'
      AND event_time < TIMESTAMPTZ '2025-09-01 00:00:00+00'
"""
