"""Reference SQL (DuckDB dialect) for greedy decoding and confidence, used to test them."""

# Class symbols by id: A-Z are 0-25, then hyphen, apostrophe and space.
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ-'' "

_BEST = """
WITH best AS (
  SELECT filename, model, probs,
         list_transform(probs, lambda f: list_position(f, list_max(f)) - 1) AS path
  FROM frame_posteriors
), dec AS (
  SELECT *, list_filter(list_transform(path, lambda c, i: CASE WHEN i = 1 OR c <> path[i - 1] THEN c ELSE -1 END),
                        lambda c: c >= 0 AND c <> 29) AS ids
  FROM best
)
"""

CTC_GREEDY_DECODE_SQL = _BEST + f"""
SELECT filename, model, ids::INTEGER[] AS ids,
       array_to_string(list_transform(ids, lambda i: substr('{_ALPHABET}', i + 1, 1)), '') AS text
FROM dec
"""

POSTERIOR_CONFIDENCE_SQL = _BEST + f"""
SELECT filename, model,
       array_to_string(list_transform(ids, lambda i: substr('{_ALPHABET}', i + 1, 1)), '') AS text,
       list_avg(list_transform(probs, lambda f: list_max(f)::DOUBLE)) AS mean_max,
       list_min(list_transform(probs, lambda f: list_max(f)::DOUBLE)) AS min_max,
       len(list_filter(probs, lambda f: len(list_filter(f, lambda v: v = list_max(f))) >= 2))::INTEGER AS n_flat
FROM dec
"""

UPSERT_MODEL_PREDICTIONS_SQL = _BEST + f"""
, texts AS (
  SELECT filename, model,
         min(array_to_string(list_transform(ids, lambda i: substr('{_ALPHABET}', i + 1, 1)), '')) AS prediction
  FROM dec GROUP BY filename, model
), piv AS (
  SELECT filename,
         min(prediction) FILTER (WHERE model = 'crnn') AS crnn,
         min(prediction) FILTER (WHERE model = 'cnn') AS cnn,
         min(prediction) FILTER (WHERE model = 'rnn') AS rnn
  FROM texts GROUP BY filename
)
SELECT coalesce(w.filename, p.filename) AS filename, w.identity,
       coalesce(p.crnn, w.crnn_predicted) AS crnn_predicted,
       coalesce(p.cnn, w.cnn_predicted) AS cnn_predicted,
       coalesce(p.rnn, w.rnn_predicted) AS rnn_predicted
FROM recognized_names w FULL OUTER JOIN piv p ON w.filename = p.filename
"""
