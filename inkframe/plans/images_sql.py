"""Reference SQL (DuckDB dialect) for the image file listing, used to test it."""

LIST_IMAGE_FILES_SQL = """
WITH f AS (
  SELECT path, length, string_split(path, '/') AS parts FROM word_images
), n AS (
  SELECT path, length, parts[len(parts)] AS filename, parts[len(parts) - 1] AS split FROM f
), e AS (
  SELECT *, CASE WHEN strpos(filename, '.') > 0 THEN lower(string_split(filename, '.')[-1]) ELSE '' END AS extension
  FROM n
)
SELECT path, split, filename, extension, extension IN ('png', 'gif', 'jpg') AS accepted, length AS size_bytes FROM e
"""
