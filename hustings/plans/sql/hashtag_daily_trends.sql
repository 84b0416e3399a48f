-- Daily posts and accounts per hashtag. DuckDB SQL over the raw tables.
WITH rows AS (
  SELECT DISTINCT upper(h.tag) AS tag, CAST(timezone('UTC', created_at) AS DATE) AS day, CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS tweet_id, author_id
  FROM (SELECT *, unnest(entities.hashtags) AS h FROM tweets_archives) WHERE h.tag IS NOT NULL AND CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS BIGINT) END IS NOT NULL
)
SELECT tag, day, COUNT(DISTINCT tweet_id) AS posts, COUNT(DISTINCT author_id) AS accounts FROM rows GROUP BY 1, 2
