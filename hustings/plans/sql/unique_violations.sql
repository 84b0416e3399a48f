-- Duplicate key and unique-column values. DuckDB SQL over the raw tables.
WITH cand AS (
  SELECT id, NULLIF(prenom, '') AS prenom, NULLIF(nom, '') AS nom, NULLIF(sexe, '') AS sexe,
    CAST(try_strptime(NULLIF(date_naissance, ''), '%d/%m/%Y') AS DATE) AS date_naissance,
    CASE WHEN regexp_full_match(id_twitter, '[0-9]+') THEN TRY_CAST(id_twitter AS BIGINT) END AS id_twitter,
    NULLIF(username, '') AS username,
    CASE compte_verifie WHEN '1' THEN true WHEN '0' THEN false END AS compte_verifie,
    CAST(try_strptime(NULLIF(date_creation_compte, ''), '%d/%m/%Y') AS DATE) AS date_creation_compte
  FROM candidats
), elec AS (
  SELECT annee, CAST(try_strptime(NULLIF(date_premier_tour, ''), '%d/%m/%Y') AS DATE) AS f,
    CAST(try_strptime(NULLIF(date_premier_tour, ''), '%d/%m/%Y') AS TIMESTAMP) - INTERVAL 62 DAY AS window_start,
    CAST(try_strptime(NULLIF(date_premier_tour, ''), '%d/%m/%Y') AS TIMESTAMP) - INTERVAL 1 SECOND AS window_end,
    NULLIF(parti_vainqueur_presidentielles, '') AS winner,
    NULLIF(preoccupation1, '') AS c1, NULLIF(preoccupation2, '') AS c2, NULLIF(preoccupation3, '') AS c3
  FROM contexte_elections WHERE annee IS NOT NULL
),
v AS (
  SELECT 'candidats' AS "table", 'id' AS key_column, CAST(id AS VARCHAR) AS value FROM cand
  UNION ALL SELECT 'candidats', 'id_twitter', CAST(id_twitter AS VARCHAR) FROM cand
  UNION ALL SELECT 'candidats', 'username', username FROM cand
  UNION ALL SELECT 'affiliation_elections', 'id', CAST(id AS VARCHAR) FROM affiliation_elections
  UNION ALL SELECT 'denomination_partis', 'nom_annee_election', NULLIF(nom_annee_election, '') FROM denomination_partis
  UNION ALL SELECT 'contexte_elections', 'annee', CAST(annee AS VARCHAR) FROM contexte_elections
  UNION ALL SELECT 'contexte_elections', 'date_premier_tour', strftime(CAST(try_strptime(NULLIF(date_premier_tour, ''), '%d/%m/%Y') AS DATE), '%Y-%m-%d') FROM contexte_elections
  UNION ALL SELECT 'tweets_archives', 'id', id FROM tweets_archives
)
SELECT "table", key_column, value, COUNT(*) AS occurrences FROM v WHERE value IS NOT NULL GROUP BY 1, 2, 3 HAVING COUNT(*) > 1
