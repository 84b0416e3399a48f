-- Stored rows and time span per listed archive. DuckDB SQL over the raw tables.
WITH files AS (SELECT string_split(path, '/')[-1] AS file_name FROM fichiers_archives WHERE path LIKE '%.json'),
per AS (SELECT archive AS file_name, COUNT(*) AS posts, MIN(created_at) AS oldest, MAX(created_at) AS newest FROM tweets_archives GROUP BY 1)
SELECT f.file_name, CAST(COALESCE(per.posts, 0) AS BIGINT) AS posts, per.oldest, per.newest FROM files f LEFT JOIN per USING (file_name)
