-- Sessions of posts less than 30 minutes apart. DuckDB SQL over the raw tables.
WITH posts AS (
  SELECT author_id AS id_twitter, id, MIN(timezone('UTC', created_at)) AS posted,
    MAX(public_metrics.like_count) AS likes, MAX(public_metrics.retweet_count) AS retweets
  FROM tweets_archives WHERE author_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
), gaps AS (
  SELECT *, CASE WHEN posted - LAG(posted) OVER (PARTITION BY id_twitter ORDER BY posted, id) < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins FROM posts
), numbered AS (SELECT *, SUM(begins) OVER (PARTITION BY id_twitter ORDER BY posted, id) AS session FROM gaps)
SELECT id_twitter, MIN(posted) AS session_start, MAX(posted) AS session_end, COUNT(*) AS posts,
  CAST(SUM(likes) AS BIGINT) AS likes, CAST(SUM(retweets) AS BIGINT) AS retweets
FROM numbered GROUP BY id_twitter, session
