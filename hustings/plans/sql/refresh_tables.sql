-- Rows written and set aside per rebuilt table. DuckDB SQL over the raw tables.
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
cy AS (
  SELECT a.id, (a.id_candidat IN (SELECT id FROM cand)) AND (a.annee_election IN (SELECT annee FROM elec))
    AND (NULLIF(a.nom_annee_election, '') IN (SELECT NULLIF(nom_annee_election, '') FROM denomination_partis)) AS ok
  FROM affiliation_elections a
),
posts AS (
  SELECT CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS tweet_id, MIN(author_id) AS author_id, MIN(COALESCE(list_transform(entities.hashtags, lambda h: upper(h.tag)), [])) AS tags FROM tweets_archives WHERE CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS BIGINT) END IS NOT NULL GROUP BY 1
),
checked AS (SELECT *, author_id IN (SELECT id_twitter FROM cand WHERE id_twitter IS NOT NULL) AS ok FROM posts),
pairs AS (SELECT DISTINCT tweet_id, unnest(tags) AS tag FROM checked WHERE ok),
counts AS (
  SELECT 'candidats' AS "table", (SELECT COUNT(*) FROM candidats) AS rows_written, 0 AS rows_quarantined
  UNION ALL SELECT 'affiliation_elections', (SELECT COUNT(*) FROM cy WHERE ok), (SELECT COUNT(*) FROM cy WHERE NOT ok OR ok IS NULL)
  UNION ALL SELECT 'denomination_partis', (SELECT COUNT(*) FROM denomination_partis), 0
  UNION ALL SELECT 'contexte_elections', (SELECT COUNT(*) FROM contexte_elections), 0
  UNION ALL SELECT 'tweets', (SELECT COUNT(*) FROM checked WHERE ok), (SELECT COUNT(*) FROM checked WHERE NOT ok OR ok IS NULL)
  UNION ALL SELECT 'tags', (SELECT COUNT(DISTINCT tag) FROM pairs WHERE tag IS NOT NULL), 0
  UNION ALL SELECT 'tweets_tags', (SELECT COUNT(*) FROM pairs WHERE tag IS NOT NULL), 0
)
SELECT "table", CAST(rows_written AS BIGINT) AS rows_written, CAST(rows_quarantined AS BIGINT) AS rows_quarantined FROM counts
