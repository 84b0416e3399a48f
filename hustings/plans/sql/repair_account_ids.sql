-- Account id texts with the id each stands for. DuckDB SQL over the raw tables.
WITH texts AS (
  SELECT id, id_twitter AS id_text, COALESCE(username, '') AS username, nom, prenom,
    CASE WHEN regexp_full_match(id_twitter, '[0-9]+') THEN TRY_CAST(id_twitter AS BIGINT) END AS own,
    regexp_extract(id_twitter, '^[0-9]+\.?([0-9]*)[eE]\+?([0-9]+)$', ['decimals', 'exponent']) AS p
  FROM candidats WHERE id_twitter <> ''
), ranges AS (
  SELECT *, TRY_CAST(id_text AS DECIMAL(38, 10)) AS middle,
    TRY_CAST('5E' || (TRY_CAST(p.exponent AS INTEGER) - length(p.decimals) - 1) AS DECIMAL(38, 10)) AS half
  FROM texts
), files AS (
  SELECT string_split(regexp_replace(string_split(path, '/')[-1], '\.json$', ''), '__') AS f
  FROM fichiers_archives WHERE path LIKE '%.json'
), accounts AS (
  SELECT DISTINCT TRY_CAST(f[1] AS BIGINT) AS account, f[2] AS username, f[3] AS nom, f[4] AS prenom
  FROM files WHERE regexp_full_match(f[1], '[0-9]+')
)
SELECT id, id_text, COALESCE(own, found) AS id_twitter,
  CASE WHEN own IS NOT NULL THEN 'kept' WHEN found IS NOT NULL THEN 'recovered' ELSE 'lost' END AS status
FROM (
  SELECT *, (
    SELECT CASE WHEN COUNT(DISTINCT a.account) = 1 THEN MIN(a.account) END FROM accounts a
    WHERE r.own IS NULL AND a.username = r.username AND a.nom = r.nom AND a.prenom = r.prenom
      AND a.account BETWEEN r.middle - r.half AND r.middle + r.half
  ) AS found
  FROM ranges r
)
