-- Stored and landed posts merged, one copy per post. DuckDB SQL over the raw tables.
WITH landed AS (
  SELECT p.id_twitter, p.year, p.page, timezone('UTC', p.fetched_at) AS fetched_at,
    CASE WHEN regexp_full_match(d.id, '[0-9]+') THEN TRY_CAST(d.id AS BIGINT) END AS tweet_id,
    d.author_id, timezone('UTC', d.created_at) AS created_at, d.text,
    d.public_metrics.like_count AS like_count, d.public_metrics.retweet_count AS retweet_count,
    d.public_metrics.reply_count AS reply_count, d.public_metrics.quote_count AS quote_count
  FROM (SELECT *, unnest(data) AS d FROM pages_api) p
),
s AS (
  SELECT author_id AS id_twitter, TRY_CAST(regexp_replace(string_split(archive, '__')[-1], '\.json$', '') AS INTEGER) AS year, CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS tweet_id, timezone('UTC', created_at) AS created_at, text,
    public_metrics.like_count AS like_count, public_metrics.retweet_count AS retweet_count,
    public_metrics.reply_count AS reply_count, public_metrics.quote_count AS quote_count,
    0 AS landed_rank, CAST(NULL AS TIMESTAMP) AS fetched, 'stored' AS origin FROM tweets_archives
),
l AS (SELECT id_twitter, year, tweet_id, created_at, text, like_count, retweet_count, reply_count, quote_count, 1, fetched_at, 'landed' FROM landed),
u AS (SELECT * FROM s UNION ALL SELECT * FROM l),
r AS (SELECT *, row_number() OVER (PARTITION BY id_twitter, year, tweet_id ORDER BY landed_rank DESC, fetched DESC NULLS LAST, like_count DESC, retweet_count DESC) AS rn
      FROM u WHERE tweet_id IS NOT NULL AND id_twitter IS NOT NULL)
SELECT id_twitter, year, tweet_id, created_at, text, like_count, retweet_count, reply_count, quote_count, origin FROM r WHERE rn = 1
