"""SQL fragments shared by the ``*_SQL`` constants defined alongside the queries.

Those constants are reference implementations in plain DuckDB SQL, not optimized for scale. They
document what each query computes and give the tests their expected results. No job runs them.
"""

from __future__ import annotations


def floor_to(expr: str, step: int) -> str:
    return f"(({expr}) - (({expr}) % {step} + {step}) % {step})"


def views(table: str = "user_behavior", needs: str = "item_id") -> str:
    """Select page views where ``ts_s`` and the space-separated ``needs`` columns are not null."""
    not_null_filters = "".join(
        f" AND {name} IS NOT NULL" for name in ["ts_s", *needs.split()]
    )
    return f"(SELECT * FROM {table} WHERE behavior = 'pv'{not_null_filters})"


def windowed(relation: str, size_s: int = 3600, slide_s: int = 300) -> str:
    """Expand each row into one row per window containing its ``ts_s``, adding ``window_end_ms``."""
    end_s = f"{floor_to('ts_s', slide_s)} + unnest(range({slide_s}, {size_s} + 1, {slide_s}))"
    return f"(SELECT *, ({end_s}) * 1000 AS window_end_ms FROM {relation})"


def item_counts(relation: str) -> str:
    return f"(SELECT window_end_ms, item_id, count(*) AS view_count FROM {relation} GROUP BY ALL)"


def top(
    relation: str,
    order: str = "view_count DESC, item_id",
    group: str = "window_end_ms",
    n: int = 3,
) -> str:
    """Select the top ``n`` rows per group, with the group columns and ``rank`` listed first."""
    return f"""(
        SELECT {group}, row_number() OVER (PARTITION BY {group} ORDER BY {order}) AS rank,
               * EXCLUDE ({group})
        FROM {relation} QUALIFY rank <= {n})"""


def hot_items(page_views: str) -> str:
    return top(item_counts(windowed(page_views)))


ARRIVAL_MS = f"({floor_to('epoch_us(arrival_time)', 1000)} // 1000)"
ARRIVAL_S = f"({floor_to('epoch_us(arrival_time)', 1000000)} // 1000000)"


def parsed_lines(table: str, columns: str) -> str:
    """Parse behavior CSV lines, selecting ``columns``, ``is_valid`` and the five typed fields."""
    return rf"""(
    WITH cut AS (
        SELECT *, string_split(rtrim(line_text, chr(13)), ',') AS f FROM {table}
    ), checked AS (
        SELECT *, regexp_full_match(line_text, '-?[0-9]+,-?[0-9]+,-?[0-9]+,[^,]*,-?[0-9]+\r?')
              AND try_cast(f[1] AS BIGINT) IS NOT NULL AND try_cast(f[2] AS BIGINT) IS NOT NULL
              AND try_cast(f[3] AS INTEGER) IS NOT NULL AND try_cast(f[5] AS BIGINT) IS NOT NULL
              AS is_valid
        FROM cut
    )
    SELECT {columns}, is_valid,
           CAST(if(is_valid, f[1], NULL) AS BIGINT) AS user_id,
           CAST(if(is_valid, f[2], NULL) AS BIGINT) AS item_id,
           CAST(if(is_valid, f[3], NULL) AS INTEGER) AS category_id,
           if(is_valid, f[4], NULL) AS behavior,
           CAST(if(is_valid, f[5], NULL) AS BIGINT) AS ts_s
    FROM checked)"""


CSV_LINES = parsed_lines("behavior_csv", "line_id, file_name")
CSV_RECORDS = (
    f"(SELECT * EXCLUDE (line_id, file_name, is_valid) FROM {CSV_LINES} WHERE is_valid)"
)

LINE_WORDS = r"""(
    SELECT *, if(body = '' AND line_text <> '', [], regexp_split_to_array(body, '[ \t\n\x0B\f\r]'))
              AS words
    FROM (SELECT *, regexp_replace(line_text, '[ \t\n\x0B\f\r]+$', '') AS body FROM text_lines))"""

WORDS = f"""(
    SELECT line_id, {ARRIVAL_MS} AS arrival_ms, generate_subscripts(words, 1) AS word_no,
           unnest(words) AS word
    FROM {LINE_WORDS})"""


def word_counts(size_ms: int = 5000) -> str:
    return f"""(
        SELECT {floor_to("arrival_ms", size_ms)} + {size_ms} AS window_end_ms, word,
               count(*) AS word_count
        FROM {WORDS} GROUP BY ALL)"""
