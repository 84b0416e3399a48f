-- One row per hashtag occurrence. DuckDB SQL over the raw tables.
SELECT archive, id, upper(h.tag) AS tag FROM (SELECT archive, id, unnest(entities.hashtags) AS h FROM tweets_archives)
