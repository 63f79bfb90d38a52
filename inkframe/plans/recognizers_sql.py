"""Reference SQL (DuckDB dialect) for the recogniser reports, used to test the jobs.

Each constant computes the same table as the job of the same name in
:mod:`inkframe.plans.recognizers`, over a ``recognized_names`` view, written
the direct way: unnest every character pair and count.
"""

# Scored rows: nulls as '', one row per input row and model, with row_no.
SCORED_ROWS = """
WITH wide AS (
  SELECT filename, coalesce(identity, '') AS identity,
         coalesce(crnn_predicted, '') AS crnn, coalesce(cnn_predicted, '') AS cnn,
         coalesce(rnn_predicted, '') AS rnn
  FROM recognized_names
), numbered AS (
  SELECT *, (row_number() OVER (ORDER BY filename, identity, crnn, cnn, rnn) - 1)::BIGINT AS row_no
  FROM wide
), scored AS (
  SELECT 'crnn' AS model, row_no, filename, identity, crnn AS prediction FROM numbered
  UNION ALL SELECT 'cnn', row_no, filename, identity, cnn FROM numbered
  UNION ALL SELECT 'rnn', row_no, filename, identity, rnn FROM numbered
), sized AS (
  SELECT *, least(length(identity), length(prediction)) AS n FROM scored
), positions AS (
  SELECT model, row_no, filename, identity, prediction, unnest(range(n)) AS j FROM sized WHERE n > 0
), pairs AS (
  SELECT model, row_no, filename, j::INTEGER AS pos,
         substring(identity, CASE WHEN model = 'rnn' AND j > 0 THEN length(identity) - j + 1 ELSE j + 1 END, 1) AS true_char,
         substring(prediction, CASE WHEN model = 'rnn' AND j > 0 THEN length(prediction) - j + 1 ELSE j + 1 END, 1) AS pred_char,
         substring(identity, j + 1, 1) AS head_true, substring(prediction, j + 1, 1) AS head_pred,
         substring(identity, CASE WHEN j > 0 THEN length(identity) - j + 1 ELSE 1 END, 1) AS tail_true,
         substring(prediction, CASE WHEN j > 0 THEN length(prediction) - j + 1 ELSE 1 END, 1) AS tail_pred
  FROM positions
)
"""

ALIGN_HEAD_PAIRS_SQL = SCORED_ROWS + """
SELECT model, row_no, filename, pos, head_true AS true_char, head_pred AS pred_char FROM pairs
"""

ALIGN_WRAPPED_TAIL_PAIRS_SQL = SCORED_ROWS + """
SELECT model, row_no, filename, pos, tail_true AS true_char, tail_pred AS pred_char FROM pairs
"""

COMPARE_RECOGNIZERS_SQL = SCORED_ROWS + """
, per_row AS (
  SELECT model, count(*)::BIGINT AS n_images, sum(n)::BIGINT AS n_pairs,
         sum(length(identity))::BIGINT AS label_chars,
         sum(CASE WHEN prediction = identity THEN 1 ELSE 0 END)::BIGINT AS n_exact
  FROM sized GROUP BY model
), per_pair AS (
  SELECT model, sum(CASE WHEN true_char = pred_char THEN 1 ELSE 0 END)::BIGINT AS matches,
         sum((unicode(true_char) - unicode(pred_char)) * (unicode(true_char) - unicode(pred_char)))::BIGINT AS sq
  FROM pairs GROUP BY model
)
SELECT r.model, r.n_images, r.n_pairs,
       CASE WHEN r.n_pairs = 0 THEN NULL ELSE 100.0 * coalesce(p.matches, 0) / r.n_pairs END AS char_pct,
       CASE WHEN r.label_chars = 0 THEN NULL ELSE 100.0 * coalesce(p.matches, 0) / r.label_chars END AS char_pct_truth,
       CASE WHEN r.n_images = 0 THEN NULL ELSE 100.0 * r.n_exact / r.n_images END AS word_pct,
       CASE WHEN r.n_pairs = 0 THEN NULL ELSE coalesce(p.sq, 0)::DOUBLE / r.n_pairs END AS mse
FROM per_row r LEFT JOIN per_pair p USING (model)
"""

CHAR_ACCURACY_TRUTH_SQL = SCORED_ROWS + """
, m AS (SELECT model, sum(CASE WHEN head_true = head_pred THEN 1 ELSE 0 END)::BIGINT AS matches
        FROM pairs GROUP BY model),
  l AS (SELECT model, sum(length(identity))::BIGINT AS label_chars FROM sized GROUP BY model)
SELECT l.model, coalesce(m.matches, 0)::BIGINT AS matches, l.label_chars,
       CASE WHEN l.label_chars = 0 THEN NULL ELSE 100.0 * coalesce(m.matches, 0) / l.label_chars END AS pct
FROM l LEFT JOIN m USING (model)
"""

CHAR_ACCURACY_OVERLAP_SQL = SCORED_ROWS + """
, m AS (SELECT model, count(*)::BIGINT AS n_pairs,
               sum(CASE WHEN true_char = pred_char THEN 1 ELSE 0 END)::BIGINT AS matches
        FROM pairs GROUP BY model),
  models AS (SELECT DISTINCT model FROM scored)
SELECT models.model, coalesce(n_pairs, 0)::BIGINT AS n_pairs, coalesce(matches, 0)::BIGINT AS matches,
       CASE WHEN coalesce(n_pairs, 0) = 0 THEN NULL ELSE 100.0 * matches / n_pairs END AS pct
FROM models LEFT JOIN m USING (model)
"""

WORD_ACCURACY_SQL = SCORED_ROWS + """
SELECT model, count(*)::BIGINT AS n_images,
       sum(CASE WHEN prediction = identity THEN 1 ELSE 0 END)::BIGINT AS n_exact,
       100.0 * sum(CASE WHEN prediction = identity THEN 1 ELSE 0 END) / count(*) AS pct
FROM scored GROUP BY model
"""

ACCURACY_BY_LABEL_LENGTH_SQL = SCORED_ROWS + """
, rows_ AS (
  SELECT model, length(identity)::INTEGER AS label_len, count(*)::BIGINT AS n_images,
         sum(CASE WHEN prediction = identity THEN 1 ELSE 0 END)::BIGINT AS n_exact,
         sum(length(identity))::BIGINT AS label_chars
  FROM sized GROUP BY model, length(identity)
), m AS (
  SELECT p.model, length(s.identity)::INTEGER AS label_len,
         sum(CASE WHEN true_char = pred_char THEN 1 ELSE 0 END)::BIGINT AS matches
  FROM pairs p JOIN (SELECT DISTINCT model, row_no, identity FROM sized) s USING (model, row_no)
  GROUP BY p.model, length(s.identity)
)
SELECT r.model, r.label_len, r.n_images, 100.0 * r.n_exact / r.n_images AS word_pct,
       CASE WHEN r.label_chars = 0 THEN NULL ELSE 100.0 * coalesce(m.matches, 0) / r.label_chars END AS char_pct_truth
FROM rows_ r LEFT JOIN m USING (model, label_len)
"""

CONFUSION_COUNTS_SQL = SCORED_ROWS + """
SELECT model, true_char, pred_char, count(*)::BIGINT AS n FROM pairs GROUP BY ALL
"""

CHAR_CLASS_REPORT_SQL = SCORED_ROWS + """
, classes AS (
  SELECT DISTINCT model, true_char AS c FROM pairs UNION SELECT DISTINCT model, pred_char FROM pairs
), stats AS (
  SELECT k.model, k.c,
         (SELECT count(*) FROM pairs p WHERE p.model = k.model AND p.true_char = k.c AND p.pred_char = k.c) AS tp,
         (SELECT count(*) FROM pairs p WHERE p.model = k.model AND p.pred_char = k.c) AS npred,
         (SELECT count(*) FROM pairs p WHERE p.model = k.model AND p.true_char = k.c) AS ntrue
  FROM classes k
), pr AS (
  SELECT model, c,
         CASE WHEN npred = 0 THEN 0.0 ELSE tp / npred END AS precision,
         CASE WHEN ntrue = 0 THEN 0.0 ELSE tp / ntrue END AS recall, ntrue
  FROM stats
)
SELECT model, c AS char, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       ntrue::BIGINT AS support
FROM pr
"""

CLASS_REPORT_AVERAGES_SQL = """
WITH report AS (""" + CHAR_CLASS_REPORT_SQL + """),
totals AS (
  SELECT model, sum(support)::BIGINT AS total FROM report GROUP BY model
)
SELECT r.model, 'accuracy' AS kind, NULL::DOUBLE AS precision, NULL::DOUBLE AS recall,
       CASE WHEN t.total = 0 THEN 0.0 ELSE sum(r.recall * r.support) / t.total END AS f1, t.total AS support
FROM report r JOIN totals t USING (model) GROUP BY r.model, t.total
UNION ALL
SELECT model, 'macro avg', avg(precision), avg(recall), avg(f1), (SELECT total FROM totals t WHERE t.model = r.model)
FROM report r GROUP BY model
UNION ALL
SELECT r.model, 'weighted avg',
       CASE WHEN t.total = 0 THEN 0.0 ELSE sum(precision * support) / t.total END,
       CASE WHEN t.total = 0 THEN 0.0 ELSE sum(recall * support) / t.total END,
       CASE WHEN t.total = 0 THEN 0.0 ELSE sum(f1 * support) / t.total END, t.total
FROM report r JOIN totals t USING (model) GROUP BY r.model, t.total
"""

_LETTER_LIST = "['A','B','C','D','E','F','G','H','I','J','K','L','M','N','O','P','Q','R','S','T','U','V','W','X','Y','Z']"
_SYMBOL_LIST = _LETTER_LIST[:-1] + ",'-','''',' ']"

CONFUSION_LETTERS_PCT_SQL = SCORED_ROWS + f"""
, kept AS (
  SELECT model, true_char, pred_char, count(*) AS n FROM pairs
  WHERE list_contains({_LETTER_LIST}, true_char) AND list_contains({_LETTER_LIST}, pred_char)
  GROUP BY ALL
), grid AS (
  SELECT m.model, t.c AS true_char, p.c AS pred_char
  FROM (SELECT DISTINCT model FROM scored) m, (SELECT unnest({_LETTER_LIST}) AS c) t,
       (SELECT unnest({_LETTER_LIST}) AS c) p
), filled AS (
  SELECT g.model, g.true_char, g.pred_char, coalesce(k.n, 0) AS n,
         sum(coalesce(k.n, 0)) OVER (PARTITION BY g.model, g.true_char) AS row_total
  FROM grid g LEFT JOIN kept k USING (model, true_char, pred_char)
)
SELECT model, true_char, pred_char,
       CASE WHEN row_total = 0 THEN 0 ELSE floor((n::DOUBLE / row_total::DOUBLE) * 100.0)::INTEGER END AS pct
FROM filled
"""

CONFUSION_ALPHABET_PCT_SQL = SCORED_ROWS + f"""
, kept AS (
  SELECT model, true_char, pred_char, count(*) AS n FROM pairs
  WHERE list_contains({_SYMBOL_LIST}, true_char) AND list_contains({_SYMBOL_LIST}, pred_char)
  GROUP BY ALL
), grid AS (
  SELECT m.model, t.c AS true_char, p.c AS pred_char
  FROM (SELECT DISTINCT model FROM scored) m, (SELECT unnest({_SYMBOL_LIST}) AS c) t,
       (SELECT unnest({_SYMBOL_LIST}) AS c) p
), filled AS (
  SELECT g.model, g.true_char, g.pred_char, coalesce(k.n, 0) AS n,
         sum(coalesce(k.n, 0)) OVER (PARTITION BY g.model, g.true_char) AS row_total
  FROM grid g LEFT JOIN kept k USING (model, true_char, pred_char)
)
SELECT model, true_char, pred_char,
       CASE WHEN row_total = 0 THEN 0.0 ELSE 100.0 * n::DOUBLE / row_total::DOUBLE END AS pct
FROM filled
"""

CODEPOINT_MSE_SQL = SCORED_ROWS + """
, m AS (SELECT model, count(*)::BIGINT AS n_pairs,
               sum((unicode(true_char) - unicode(pred_char)) * (unicode(true_char) - unicode(pred_char))) AS sq
        FROM pairs GROUP BY model)
SELECT s.model, coalesce(n_pairs, 0)::BIGINT AS n_pairs,
       CASE WHEN coalesce(n_pairs, 0) = 0 THEN NULL ELSE sq::DOUBLE / n_pairs END AS mse
FROM (SELECT DISTINCT model FROM scored) s LEFT JOIN m USING (model)
"""

F1_BY_LETTER_SQL = """
WITH report AS (""" + CHAR_CLASS_REPORT_SQL + f"""),
letters AS (SELECT unnest({_LETTER_LIST}) AS char)
SELECT l.char,
       coalesce((SELECT f1 FROM report r WHERE r.model = 'crnn' AND r.char = l.char), 0.0) AS crnn,
       coalesce((SELECT f1 FROM report r WHERE r.model = 'cnn' AND r.char = l.char), 0.0) AS cnn,
       coalesce((SELECT f1 FROM report r WHERE r.model = 'rnn' AND r.char = l.char), 0.0) AS rnn
FROM letters l
"""

FILL_MISSING_PREDICTIONS_SQL = """
SELECT filename, coalesce(identity, '') AS identity, coalesce(crnn_predicted, '') AS crnn_predicted,
       coalesce(cnn_predicted, '') AS cnn_predicted, coalesce(rnn_predicted, '') AS rnn_predicted
FROM recognized_names
"""

DROP_MISSING_PREDICTIONS_SQL = """
SELECT filename, 'crnn' AS model, identity, crnn_predicted AS prediction FROM recognized_names WHERE crnn_predicted IS NOT NULL
UNION ALL SELECT filename, 'cnn', identity, cnn_predicted FROM recognized_names WHERE cnn_predicted IS NOT NULL
UNION ALL SELECT filename, 'rnn', identity, rnn_predicted FROM recognized_names WHERE rnn_predicted IS NOT NULL
"""

UNPIVOT_PREDICTIONS_SQL = """
SELECT filename, identity, 'crnn' AS model, crnn_predicted AS prediction FROM recognized_names
UNION ALL SELECT filename, identity, 'cnn', cnn_predicted FROM recognized_names
UNION ALL SELECT filename, identity, 'rnn', rnn_predicted FROM recognized_names
"""
