-- The tag dictionary after adding tags first seen in landed pages. DuckDB SQL over the raw tables.
WITH stored AS (
  SELECT DISTINCT upper(h.tag) AS tag FROM (SELECT unnest(entities.hashtags) AS h FROM tweets_archives) WHERE h.tag IS NOT NULL
),
sd AS (SELECT CAST(row_number() OVER (ORDER BY tag) AS BIGINT) AS tag_id, tag FROM stored),
incoming AS (
  SELECT DISTINCT upper(h.tag) AS tag FROM (SELECT unnest(d.entities.hashtags) AS h FROM (SELECT unnest(data) AS d FROM pages_api)) WHERE h.tag IS NOT NULL
),
new AS (SELECT tag FROM incoming WHERE tag NOT IN (SELECT tag FROM stored))
SELECT tag_id, tag, 'stored' AS origin FROM sd
UNION ALL
SELECT CAST((SELECT COALESCE(MAX(tag_id), 0) FROM sd) + row_number() OVER (ORDER BY tag) AS BIGINT), tag, 'added' FROM new
