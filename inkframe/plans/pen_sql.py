"""Reference SQL (DuckDB dialect) for the pen-event checks and counts, used to test them."""

DISTINCT_EVENTS = """
WITH ev AS (
  SELECT * EXCLUDE (rn), lower(trim(kind)) AS kind_norm FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id) AS rn FROM pen_events) WHERE rn = 1)
"""

VALIDATE_PEN_EVENTS_SQL = DISTINCT_EVENTS + """
, checked AS (
  SELECT event_id, canvas_id, seq, kind_norm,
    CASE
      WHEN kind_norm IS NULL OR kind_norm NOT IN ('move', 'release', 'undo', 'predict') THEN 'unknown_kind'
      WHEN kind_norm = 'move' AND (x IS NULL OR y IS NULL) THEN 'missing_position'
      WHEN kind_norm IN ('move', 'release') AND (x < 0 OR x > 255 OR y < 0 OR y > 63) THEN 'off_canvas'
      WHEN kind <> kind_norm THEN 'kind_case'
    END AS reason
  FROM ev)
SELECT event_id, canvas_id, seq, kind_norm, reason IS NULL AS valid, reason FROM checked
"""

CANVAS_COUNTS_SQL = DISTINCT_EVENTS + """
SELECT canvas_id, count(*) AS n_events,
  count(*) FILTER (WHERE kind_norm = 'move') AS n_moves,
  count(*) FILTER (WHERE kind_norm = 'release') AS n_releases,
  count(*) FILTER (WHERE kind_norm = 'undo') AS n_undos,
  count(*) FILTER (WHERE kind_norm = 'predict') AS n_predicts,
  count(*) FILTER (WHERE kind_norm IS NULL OR kind_norm NOT IN ('move', 'release', 'undo', 'predict')) AS n_other,
  min(ts) AS first_ts, max(ts) AS last_ts,
  count(*) FILTER (WHERE kind_norm = 'move' AND (x < 0 OR x > 255 OR y < 0 OR y > 63)) AS n_off_canvas
FROM ev GROUP BY canvas_id
"""

PEN_ACTIVITY_WINDOWS_SQL = DISTINCT_EVENTS + """
SELECT canvas_id, time_bucket(INTERVAL 10 MINUTE, ts) AS window_start, count(*) AS n_events,
       count(*) FILTER (WHERE kind_norm = 'move') AS n_moves,
       count(*) FILTER (WHERE kind_norm = 'predict') AS n_predicts
FROM ev GROUP BY ALL
"""
