"""Reference SQL (DuckDB dialect) for the manifest jobs, used to test them.

DuckDB upper-cases ``ß`` to ``ẞ`` where Unicode's full case mapping (and Spark)
gives ``SS``, so the cleaned label maps ``ß`` to ``ss`` before ``upper``.
"""

# Identity values the manifest reader treats as missing.
_READ_MARKERS = ("'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', 'None', "
                 "'#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN'")
# Identity values the cleaning job treats as missing.
_CLEAN_MARKERS = "'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '<NA>', 'None', '#N/A'"

READ_LABEL_MANIFEST_SQL = f"""
SELECT split, filename, CASE WHEN identity IN ({_READ_MARKERS}) THEN NULL ELSE identity END AS identity
FROM name_labels
"""

CLEANED = f"""
WITH tagged AS (
  SELECT split, filename, CASE WHEN identity IN ({_CLEAN_MARKERS}) THEN NULL ELSE identity END AS identity
  FROM name_labels WHERE split IN ('train', 'validation')
), kept AS (
  SELECT split, filename, upper(replace(identity, 'ß', 'ss')) AS identity FROM tagged
  WHERE split IS NOT NULL AND filename IS NOT NULL AND identity IS NOT NULL AND identity <> 'UNREADABLE'
), cleaned AS (
  SELECT *, (row_number() OVER (PARTITION BY split ORDER BY filename, identity) - 1)::BIGINT AS row_idx FROM kept
)
"""

CLEAN_LABEL_MANIFEST_SQL = CLEANED + "SELECT split, filename, identity, row_idx FROM cleaned"

DROP_NULL_LABELS_SQL = f"""
SELECT * FROM ({READ_LABEL_MANIFEST_SQL})
WHERE split IS NOT NULL AND filename IS NOT NULL AND identity IS NOT NULL
"""

UNREADABLE_ROWS_SQL = "SELECT split, filename, identity FROM name_labels WHERE identity = 'UNREADABLE'"

DROP_UNREADABLE_SQL = """
SELECT split, filename, identity FROM name_labels WHERE identity IS NULL OR identity <> 'UNREADABLE'
"""

CLEANING_ROW_COUNTS_SQL = f"""
WITH r AS ({READ_LABEL_MANIFEST_SQL}),
f AS (SELECT split, (split IS NULL OR filename IS NULL OR identity IS NULL) AS has_null, identity FROM r)
SELECT split, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE has_null)::BIGINT AS n_null,
       count(*) FILTER (WHERE NOT has_null AND identity = 'UNREADABLE')::BIGINT AS n_unreadable,
       (count(*) - count(*) FILTER (WHERE has_null)
        - count(*) FILTER (WHERE NOT has_null AND identity = 'UNREADABLE'))::BIGINT AS n_clean
FROM f GROUP BY split
"""

NULL_LABEL_COUNTS_SQL = f"""
SELECT split, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE identity IS NULL)::BIGINT AS n_null
FROM ({READ_LABEL_MANIFEST_SQL}) GROUP BY split
"""

LABEL_PROFILE_SQL = f"""
WITH r AS ({READ_LABEL_MANIFEST_SQL}),
long AS (
  SELECT 'split' AS "column", split AS value FROM r
  UNION ALL SELECT 'filename', filename FROM r
  UNION ALL SELECT 'identity', identity FROM r
), freq AS (
  SELECT "column", value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) AS rk FROM freq
), cols AS (SELECT DISTINCT "column" FROM long)
SELECT c."column",
       coalesce((SELECT sum(n) FROM freq f WHERE f."column" = c."column"), 0)::BIGINT AS count,
       (SELECT count(*) FROM freq f WHERE f."column" = c."column")::BIGINT AS unique,
       (SELECT value FROM ranked k WHERE k."column" = c."column" AND rk = 1) AS top,
       (SELECT n FROM ranked k WHERE k."column" = c."column" AND rk = 1)::BIGINT AS freq
FROM cols c
"""

_WHITE_SPACE = r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

SPLIT_QUALITY_REPORT_SQL = f"""
WITH r AS ({READ_LABEL_MANIFEST_SQL}),
u AS (SELECT *, upper(replace(identity, 'ß', 'ss')) AS up FROM r),
base AS (
  SELECT split, count(*)::BIGINT AS n_rows,
         count(*) FILTER (WHERE identity IS NULL)::BIGINT AS n_null,
         count(*) FILTER (WHERE up = 'UNREADABLE')::BIGINT AS n_marker,
         count(*) FILTER (WHERE identity IS NOT NULL AND up <> identity)::BIGINT AS n_not_upper,
         count(*) FILTER (WHERE regexp_matches(identity, '^{_WHITE_SPACE}|{_WHITE_SPACE}$'))::BIGINT AS n_edge_space,
         count(*) FILTER (WHERE regexp_matches(up, '[^A-Z'' -]'))::BIGINT AS n_outside,
         count(*) FILTER (WHERE length(identity) > 24)::BIGINT AS n_too_long
  FROM u GROUP BY split
), pairs AS (SELECT DISTINCT split, filename, identity FROM r),
rep AS (SELECT split, count(*) AS n_pairs FROM pairs GROUP BY split),
conf AS (
  SELECT split, count(*) FILTER (WHERE k >= 2) AS n_conflict
  FROM (SELECT split, filename, count(identity) AS k FROM pairs GROUP BY split, filename) GROUP BY split
)
SELECT b.split, n_rows, n_null, n_marker, n_not_upper, n_edge_space, n_outside, n_too_long,
       (n_rows - n_pairs)::BIGINT AS n_repeat, n_conflict::BIGINT AS n_conflict
FROM base b JOIN rep USING (split) JOIN conf USING (split)
"""

CONFLICTING_LABELS_SQL = f"""
WITH r AS ({READ_LABEL_MANIFEST_SQL})
SELECT split, filename, list_sort(list(DISTINCT identity) FILTER (WHERE identity IS NOT NULL)) AS identities,
       count(*)::BIGINT AS n_rows
FROM r GROUP BY split, filename
HAVING count(DISTINCT identity) >= 2
"""

FIRST_ROWS_SQL = CLEANED + "SELECT split, filename, identity, row_idx FROM cleaned WHERE row_idx < 5"

LAST_ROWS_SQL = CLEANED + """
SELECT split, filename, identity, row_idx FROM cleaned c
WHERE row_idx >= (SELECT count(*) FROM cleaned d WHERE d.split = c.split) - 5
"""

ROW_RANGE_SQL = CLEANED + """
SELECT split, filename, identity, row_idx FROM cleaned
WHERE split = 'train' AND row_idx >= 0 AND row_idx < 30000
"""

LABEL_CHAR_FREQUENCY_SQL = CLEANED + """
, chars AS (
  SELECT split, row_idx, substring(identity, i + 1, 1) AS ch
  FROM (SELECT split, row_idx, identity, unnest(range(length(identity))) AS i FROM cleaned)
)
SELECT split, ch AS char, count(*)::BIGINT AS n, count(DISTINCT row_idx)::BIGINT AS n_labels,
       list_contains(['A','B','C','D','E','F','G','H','I','J','K','L','M','N','O','P','Q','R','S','T','U','V',
                      'W','X','Y','Z','-','''',' '], ch) AS in_alphabet
FROM chars GROUP BY split, ch
"""

TOP_NAMES_SQL = CLEANED + """
, counts AS (SELECT split, identity, count(*)::BIGINT AS n FROM cleaned GROUP BY split, identity),
ranked AS (SELECT *, row_number() OVER (PARTITION BY split ORDER BY n DESC, identity) AS rank FROM counts)
SELECT split, rank::INTEGER AS rank, identity, n FROM ranked WHERE rank <= 20
"""

_ALPHABET_POSITION = "instr('ABCDEFGHIJKLMNOPQRSTUVWXYZ-'' ', substring(identity, i + 1, 1)) - 1"

ENCODE_LABELS_SQL = CLEANED + f"""
SELECT split, row_idx, filename,
       list_transform(range(length(identity)), lambda i: ({_ALPHABET_POSITION})::INTEGER) AS ids,
       length(list_filter(list_transform(range(length(identity)), lambda i: {_ALPHABET_POSITION}),
                          lambda x: x = -1))::INTEGER AS n_unknown
FROM cleaned
"""

DECODE_LABEL_IDS_SQL = CLEANED + """
, cut AS (
  SELECT split, row_idx, identity,
         coalesce(regexp_extract(identity, '^[A-Z'' -]*', 0), '') AS text
  FROM cleaned
)
SELECT split, row_idx, text, text = identity AS round_trip FROM cut
"""

BUILD_CTC_TARGETS_SQL = CLEANED + f"""
, t AS (
  SELECT split, filename, identity, length(identity)::INTEGER AS label_len,
         list_transform(range(length(identity)), lambda i: ({_ALPHABET_POSITION})::INTEGER) AS ids
  FROM cleaned
), r AS (
  SELECT *, CASE WHEN label_len > 24 THEN 'too_long' WHEN list_contains(ids, -1) THEN 'unknown_char' END AS reject_reason
  FROM t
)
SELECT split, filename, identity,
       CASE WHEN reject_reason IS NULL THEN list_concat(ids, list_transform(range(24 - label_len), lambda i: -1)) END AS label_ids,
       label_len, 62 AS input_len, reject_reason
FROM r
"""

JOIN_TRUTH_SQL = CLEANED + """
, preds AS (
  SELECT filename, 'crnn' AS model, crnn_predicted AS prediction FROM recognized_names
  UNION ALL SELECT filename, 'cnn', cnn_predicted FROM recognized_names
  UNION ALL SELECT filename, 'rnn', rnn_predicted FROM recognized_names
)
SELECT p.filename, p.model, c.split, c.identity AS truth, p.prediction
FROM preds p JOIN cleaned c ON p.filename = c.filename
"""

APPROX_DISTINCT_NAMES_EXACT_SQL = CLEANED + """
SELECT split, count(*)::BIGINT AS n_rows, count(DISTINCT identity)::BIGINT AS n_names FROM cleaned GROUP BY split
"""
