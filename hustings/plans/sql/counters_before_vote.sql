-- Each post's counters as last known before the first round's day. DuckDB SQL over the raw tables.
WITH welec AS (
  SELECT annee AS year, CAST(try_strptime(NULLIF(date_premier_tour, ''), '%d/%m/%Y') AS TIMESTAMP) AS vote
  FROM contexte_elections WHERE annee IS NOT NULL
), files AS (
  SELECT string_split(path, '/')[-1] AS archive, MAX(timezone('UTC', modification_time)) AS fetched FROM fichiers_archives GROUP BY 1
), stored AS (
  SELECT author_id AS id_twitter, TRY_CAST(regexp_replace(string_split(archive, '__')[-1], '\.json$', '') AS INTEGER) AS year, CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS tweet_id,
    GREATEST(COALESCE(f.fetched, timezone('UTC', created_at)), timezone('UTC', created_at)) AS known, public_metrics AS m
  FROM tweets_archives t LEFT JOIN files f USING (archive)
), landed AS (
  SELECT id_twitter, year, CASE WHEN regexp_full_match(d.id, '[0-9]+') THEN TRY_CAST(d.id AS BIGINT) END AS tweet_id,
    GREATEST(timezone('UTC', fetched_at), timezone('UTC', d.created_at)) AS known, d.public_metrics AS m
  FROM (SELECT *, unnest(data) AS d FROM pages_api)
), copies AS (
  SELECT id_twitter, year, tweet_id, CASE WHEN known < vote THEN known END AS known, m.like_count AS like_count, m.retweet_count AS retweet_count, m.reply_count AS reply_count, m.quote_count AS quote_count
  FROM (SELECT id_twitter, year, tweet_id, known, m FROM stored UNION ALL SELECT id_twitter, year, tweet_id, known, m FROM landed)
  JOIN welec USING (year) WHERE tweet_id IS NOT NULL AND id_twitter IS NOT NULL
), latest AS (SELECT *, MAX(known) OVER (PARTITION BY id_twitter, year, tweet_id) AS last FROM copies)
SELECT id_twitter, year, tweet_id, MAX(known) AS known_at,
  MAX(like_count) FILTER (WHERE known = last) AS like_count, MAX(retweet_count) FILTER (WHERE known = last) AS retweet_count, MAX(reply_count) FILTER (WHERE known = last) AS reply_count, MAX(quote_count) FILTER (WHERE known = last) AS quote_count
FROM latest GROUP BY id_twitter, year, tweet_id
