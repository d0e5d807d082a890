"""DuckDB renderings of the line rules, used by the reference SQL of each job.

Each function returns a SQL expression text; the reference queries in the
job modules are assembled from them once, at import time.
"""

from __future__ import annotations

PAD = "' ' || chr(9) || chr(13)"
INT_RE = r"[ \t\r]*[+-]?[0-9]+[ \t\r]*"
NUM_RE = r"[ \t\r]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r]*"
BLANK_RE = r"[ \t\r\n]*"


def fields(x: str, sep: str = ",") -> str:
    """Split at ``sep`` with trailing empty fields removed."""
    esc = "\\" + sep if sep in ".^$|()[]{}*+?\\" else sep
    stripped = f"regexp_replace({x}, '({esc})+$', '')"
    return (
        f"(CASE WHEN {x} <> '' AND {stripped} = '' THEN []::VARCHAR[] "
        f"ELSE string_split({stripped}, '{sep}') END)"
    )


def trimmed(x: str) -> str:
    return f"trim({x}, {PAD})"


def as_int(x: str, typ: str = "INTEGER") -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{INT_RE}') THEN TRY_CAST({trimmed(x)} AS {typ}) END)"


def as_number(x: str) -> str:
    v = f"TRY_CAST({trimmed(x)} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({x}, '{NUM_RE}') AND isfinite({v}) THEN {v} END)"


def is_blank(x: str) -> str:
    return f"regexp_full_match({x}, '{BLANK_RE}')"


def dot(a: str, b: str) -> str:
    """Left-to-right double dot product of two equal-length lists."""
    return (
        f"list_reduce(list_transform(range(1, len({a}) + 1), "
        f"lambda j: CAST({a}[j] AS DOUBLE) * CAST({b}[j] AS DOUBLE)), lambda x, y: x + y)"
    )


def md5_bucket(key: str) -> str:
    return f"(('0x' || substr(md5({key}), 1, 8))::BIGINT % 100)"


# All rating lines with their parse: n_fields, user_id, item_id, rating, reason.
PARSED_RATING_LINES = f"""
parsed_rating_lines AS (
  SELECT feed_day, feed, line, arrived_at, n_fields, user_id, item_id, rating,
         CASE WHEN {is_blank('line')} THEN 'blank'
              WHEN n_fields <> 3 THEN 'field_count'
              WHEN user_id IS NULL THEN 'user_id'
              WHEN item_id IS NULL THEN 'item_id'
              WHEN rating IS NULL THEN 'rating' END AS reason
  FROM (
    SELECT *, len(f) AS n_fields,
           CASE WHEN len(f) = 3 THEN {as_int('f[1]')} END AS user_id,
           CASE WHEN len(f) = 3 THEN {as_int('f[2]')} END AS item_id,
           CASE WHEN len(f) = 3 THEN {as_number('f[3]')} END AS rating
    FROM (SELECT feed_day, feed, line, arrived_at, {fields('line')} AS f FROM rating_lines)
  )
),
valid_ratings AS (
  SELECT feed_day, feed, user_id, item_id, rating, arrived_at FROM parsed_rating_lines WHERE reason IS NULL
)"""
