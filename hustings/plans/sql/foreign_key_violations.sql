-- References that point to nothing. DuckDB SQL over the raw tables.
WITH cand AS (
  SELECT id, NULLIF(prenom, '') AS prenom, NULLIF(nom, '') AS nom, NULLIF(sexe, '') AS sexe,
    CAST(try_strptime(NULLIF(date_naissance, ''), '%d/%m/%Y') AS DATE) AS date_naissance,
    CASE WHEN regexp_full_match(id_twitter, '[0-9]+') THEN TRY_CAST(id_twitter AS BIGINT) END AS id_twitter,
    NULLIF(username, '') AS username,
    CASE compte_verifie WHEN '1' THEN true WHEN '0' THEN false END AS compte_verifie,
    CAST(try_strptime(NULLIF(date_creation_compte, ''), '%d/%m/%Y') AS DATE) AS date_creation_compte
  FROM candidats
)
SELECT 'candidacy_candidate' AS relation, CAST(id AS VARCHAR) AS row_key, CAST(id_candidat AS VARCHAR) AS value FROM affiliation_elections
  WHERE id_candidat IS NOT NULL AND id_candidat NOT IN (SELECT id FROM cand WHERE id IS NOT NULL)
UNION ALL
SELECT 'candidacy_election', CAST(id AS VARCHAR), CAST(annee_election AS VARCHAR) FROM affiliation_elections
  WHERE annee_election IS NOT NULL AND annee_election NOT IN (SELECT annee FROM contexte_elections WHERE annee IS NOT NULL)
UNION ALL
SELECT 'candidacy_party', CAST(id AS VARCHAR), NULLIF(nom_annee_election, '') FROM affiliation_elections
  WHERE NULLIF(nom_annee_election, '') IS NOT NULL
    AND NULLIF(nom_annee_election, '') NOT IN (SELECT NULLIF(nom_annee_election, '') FROM denomination_partis WHERE NULLIF(nom_annee_election, '') IS NOT NULL)
UNION ALL
SELECT 'post_author', id, CAST(MIN(author_id) AS VARCHAR) FROM tweets_archives
  WHERE author_id IS NOT NULL AND author_id NOT IN (SELECT id_twitter FROM cand WHERE id_twitter IS NOT NULL)
  GROUP BY id
