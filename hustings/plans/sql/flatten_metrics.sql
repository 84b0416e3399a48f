-- Counters of every archived row. DuckDB SQL over the raw tables.
SELECT archive, id, public_metrics.retweet_count AS retweet_count, public_metrics.reply_count AS reply_count,
  public_metrics.like_count AS like_count, public_metrics.quote_count AS quote_count FROM tweets_archives
