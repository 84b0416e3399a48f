-- Distinct upper-cased hashtags ranked in code point order. DuckDB SQL over the raw tables.
WITH tags AS (
  SELECT DISTINCT upper(h.tag) AS tag FROM (SELECT unnest(entities.hashtags) AS h FROM tweets_archives) WHERE h.tag IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY tag) AS BIGINT) AS tag_id, tag FROM tags
