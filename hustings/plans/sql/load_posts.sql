-- The post table: one row per post id, counters maximal. DuckDB SQL over the raw tables.
SELECT CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS tweet_id, MIN(author_id) AS author_id,
  CAST(MIN(timezone('UTC', created_at)) AS DATE) AS publication_date,
  MAX(public_metrics.like_count) AS like_counts, MAX(public_metrics.reply_count) AS reply_counts,
  MAX(public_metrics.retweet_count) AS retweet_counts, MAX(public_metrics.quote_count) AS quote_counts,
  MIN(reply_settings) AS reply_settings, MIN(possibly_sensitive) AS possibly_sensitive,
  CAST(NULL AS VARCHAR) AS label, CAST(NULL AS DOUBLE) AS polarity, MIN(text) AS content,
  MIN(COALESCE(list_transform(entities.hashtags, lambda h: upper(h.tag)), [])) AS tags
FROM tweets_archives
WHERE CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS BIGINT) END IS NOT NULL
GROUP BY 1
