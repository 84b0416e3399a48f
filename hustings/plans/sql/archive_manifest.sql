-- Listed archives with their name parts. DuckDB SQL over the raw tables.
WITH files AS (
  SELECT string_split(path, '/')[-1] AS file_name, length FROM fichiers_archives WHERE path LIKE '%.json'
), parts AS (SELECT *, string_split(regexp_replace(file_name, '\.json$', ''), '__') AS p FROM files)
SELECT file_name, CASE WHEN regexp_full_match(p[1], '[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS id_twitter,
  NULLIF(p[2], '') AS username, p[3] AS nom, p[4] AS prenom, TRY_CAST(p[5] AS INTEGER) AS annee, length, length <= 2 AS is_empty
FROM parts
