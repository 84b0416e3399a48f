-- Distinct (post, tag id) links. DuckDB SQL over the raw tables.
WITH pairs AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS tweet_id, upper(h.tag) AS tag
  FROM (SELECT id, unnest(entities.hashtags) AS h FROM tweets_archives) WHERE h.tag IS NOT NULL AND CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS BIGINT) END IS NOT NULL
),
dict AS (SELECT tag, row_number() OVER (ORDER BY tag) AS tag_id FROM (SELECT DISTINCT tag FROM pairs))
SELECT p.tweet_id, CAST(d.tag_id AS BIGINT) AS tag_id FROM pairs p JOIN dict d USING (tag)
