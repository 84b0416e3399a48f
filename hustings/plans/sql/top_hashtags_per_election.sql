-- The ten most used hashtags per election year. DuckDB SQL over the raw tables.
WITH rows AS (
  SELECT DISTINCT TRY_CAST(regexp_replace(string_split(archive, '__')[-1], '\.json$', '') AS INTEGER) AS annee, upper(h.tag) AS tag, CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS tweet_id
  FROM (SELECT *, unnest(entities.hashtags) AS h FROM tweets_archives) WHERE h.tag IS NOT NULL AND CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS BIGINT) END IS NOT NULL
), counts AS (SELECT annee, tag, COUNT(*) AS posts FROM rows WHERE annee IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT annee, CAST(row_number() OVER (PARTITION BY annee ORDER BY posts DESC, tag) AS INTEGER) AS rank, tag, posts FROM counts)
SELECT * FROM ranked WHERE rank <= 10
