-- Ages in completed years on the latest first-round date. DuckDB SQL over the raw tables.
WITH cand AS (
  SELECT id, NULLIF(prenom, '') AS prenom, NULLIF(nom, '') AS nom, NULLIF(sexe, '') AS sexe,
    CAST(try_strptime(NULLIF(date_naissance, ''), '%d/%m/%Y') AS DATE) AS date_naissance,
    CASE WHEN regexp_full_match(id_twitter, '[0-9]+') THEN TRY_CAST(id_twitter AS BIGINT) END AS id_twitter,
    NULLIF(username, '') AS username,
    CASE compte_verifie WHEN '1' THEN true WHEN '0' THEN false END AS compte_verifie,
    CAST(try_strptime(NULLIF(date_creation_compte, ''), '%d/%m/%Y') AS DATE) AS date_creation_compte
  FROM candidats
),
params AS (SELECT MAX(CAST(try_strptime(NULLIF(date_premier_tour, ''), '%d/%m/%Y') AS DATE)) AS d FROM contexte_elections)
SELECT id, CAST(year(params.d) - year(date_naissance) - CASE WHEN month(params.d) < month(date_naissance) OR (month(params.d) = month(date_naissance) AND day(params.d) < day(date_naissance)) THEN 1 ELSE 0 END AS INTEGER) AS age FROM cand, params
