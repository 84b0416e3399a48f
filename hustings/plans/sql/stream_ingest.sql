-- The archive after streaming the landed pages. DuckDB SQL over the raw tables.
WITH welec AS (
  SELECT annee, CAST(try_strptime(NULLIF(date_premier_tour, ''), '%d/%m/%Y') AS DATE) AS f,
    CAST(try_strptime(NULLIF(date_premier_tour, ''), '%d/%m/%Y') AS TIMESTAMP) - INTERVAL 62 DAY AS window_start,
    CAST(try_strptime(NULLIF(date_premier_tour, ''), '%d/%m/%Y') AS TIMESTAMP) - INTERVAL 1 SECOND AS window_end,
    NULLIF(parti_vainqueur_presidentielles, '') AS winner,
    NULLIF(preoccupation1, '') AS c1, NULLIF(preoccupation2, '') AS c2, NULLIF(preoccupation3, '') AS c3
  FROM contexte_elections WHERE annee IS NOT NULL
), stored AS (
  SELECT author_id AS id_twitter, TRY_CAST(regexp_replace(string_split(archive, '__')[-1], '\.json$', '') AS INTEGER) AS year, CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS tweet_id,
    MIN(timezone('UTC', created_at)) AS created_at, MIN(text) AS text,
    MAX(public_metrics.like_count) AS like_count, MAX(public_metrics.retweet_count) AS retweet_count,
    MAX(public_metrics.reply_count) AS reply_count, MAX(public_metrics.quote_count) AS quote_count
  FROM tweets_archives
  WHERE CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS BIGINT) END IS NOT NULL AND author_id IS NOT NULL
  GROUP BY ALL
), landed AS (
  SELECT p.id_twitter, p.year, p.page, timezone('UTC', p.fetched_at) AS fetched_at,
    CASE WHEN regexp_full_match(d.id, '[0-9]+') THEN TRY_CAST(d.id AS BIGINT) END AS tweet_id,
    d.author_id, timezone('UTC', d.created_at) AS created_at, d.text,
    d.public_metrics.like_count AS like_count, d.public_metrics.retweet_count AS retweet_count,
    d.public_metrics.reply_count AS reply_count, d.public_metrics.quote_count AS quote_count
  FROM (SELECT *, unnest(data) AS d FROM pages_api) p
),
kept AS (
  SELECT l.*, row_number() OVER (PARTITION BY l.id_twitter, l.year, l.tweet_id ORDER BY l.fetched_at) AS rn
  FROM landed l JOIN welec e ON e.annee = l.year
  WHERE l.tweet_id IS NOT NULL AND l.created_at BETWEEN e.window_start AND e.window_end
),
final AS (
  SELECT id_twitter, year, tweet_id, created_at, text, like_count, retweet_count, reply_count, quote_count, 'stored' AS origin FROM stored
  UNION ALL
  SELECT k.id_twitter, k.year, k.tweet_id, k.created_at, k.text, k.like_count, k.retweet_count, k.reply_count, k.quote_count, 'landed'
  FROM kept k WHERE k.rn = 1 AND NOT EXISTS (SELECT 1 FROM stored s WHERE s.id_twitter = k.id_twitter AND s.year = k.year AND s.tweet_id = k.tweet_id)
)
SELECT * FROM final
