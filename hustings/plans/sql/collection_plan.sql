-- The fetch plan per pair. DuckDB SQL over the raw tables.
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
pairs AS (
  SELECT DISTINCT cand.id_twitter, a.annee_election AS annee FROM affiliation_elections a
  JOIN elec e ON e.annee = a.annee_election JOIN cand ON cand.id = a.id_candidat WHERE cand.id_twitter IS NOT NULL
),
marks AS (
  SELECT author_id AS id_twitter, TRY_CAST(regexp_replace(string_split(archive, '__')[-1], '\.json$', '') AS INTEGER) AS annee, MAX(date_trunc('second', timezone('UTC', created_at))) AS mark FROM tweets_archives GROUP BY ALL
)
SELECT p.id_twitter, p.annee, e.window_start, e.window_end, m.mark,
  CASE WHEN m.mark > e.window_start AND m.mark < e.window_end THEN m.mark + INTERVAL 1 SECOND ELSE e.window_start END AS fetch_start
FROM pairs p JOIN elec e ON e.annee = p.annee LEFT JOIN marks m ON m.id_twitter = p.id_twitter AND m.annee = p.annee
