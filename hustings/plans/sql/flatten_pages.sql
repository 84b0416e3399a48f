-- One row per landed post. DuckDB SQL over the raw tables.
WITH landed AS (
  SELECT p.id_twitter, p.year, p.page, timezone('UTC', p.fetched_at) AS fetched_at,
    CASE WHEN regexp_full_match(d.id, '[0-9]+') THEN TRY_CAST(d.id AS BIGINT) END AS tweet_id,
    d.author_id, timezone('UTC', d.created_at) AS created_at, d.text,
    d.public_metrics.like_count AS like_count, d.public_metrics.retweet_count AS retweet_count,
    d.public_metrics.reply_count AS reply_count, d.public_metrics.quote_count AS quote_count
  FROM (SELECT *, unnest(data) AS d FROM pages_api) p
)
SELECT id_twitter, year, page, fetched_at, tweet_id, author_id, created_at, text, like_count, retweet_count FROM landed
