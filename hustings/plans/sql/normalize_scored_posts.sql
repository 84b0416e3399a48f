-- The older loader's flat rows. DuckDB SQL over the raw tables.
SELECT CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS tweet_id, author_id, CAST(timezone('UTC', created_at) AS DATE) AS publication_date,
  public_metrics.like_count AS like_counts, public_metrics.reply_count AS reply_counts,
  public_metrics.retweet_count AS retweet_counts, public_metrics.quote_count AS quote_counts,
  reply_settings, possibly_sensitive, CAST(NULL AS VARCHAR) AS label, CAST(NULL AS DOUBLE) AS polarity,
  regexp_replace(text, '[!-/:-@\[-`{-~]', '', 'g') AS content
FROM tweets_archives
