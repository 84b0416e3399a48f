-- Candidacy-post pairs in the 21 days up to the first round. DuckDB SQL over the raw tables.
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
), posts AS (
  SELECT author_id, CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS tweet_id, CAST(MIN(timezone('UTC', created_at)) AS DATE) AS d, MIN(text) AS text
  FROM tweets_archives WHERE CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS BIGINT) END IS NOT NULL AND author_id IS NOT NULL GROUP BY 1, 2
), anch AS (
  SELECT DISTINCT a.id_candidat, a.annee_election, cand.id_twitter, e.f, e.c1, e.c2, e.c3
  FROM affiliation_elections a JOIN elec e ON e.annee = a.annee_election JOIN cand ON cand.id = a.id_candidat
  WHERE cand.id_twitter IS NOT NULL
)
SELECT DISTINCT an.id_candidat, an.annee_election, p.tweet_id, p.d AS publication_date
FROM anch an JOIN posts p ON p.author_id = an.id_twitter AND p.d BETWEEN an.f - INTERVAL 21 DAY AND an.f
