-- Candidates with a usable account. DuckDB SQL over the raw tables.
WITH cand AS (
  SELECT id, NULLIF(prenom, '') AS prenom, NULLIF(nom, '') AS nom, NULLIF(sexe, '') AS sexe,
    CAST(try_strptime(NULLIF(date_naissance, ''), '%d/%m/%Y') AS DATE) AS date_naissance,
    CASE WHEN regexp_full_match(id_twitter, '[0-9]+') THEN TRY_CAST(id_twitter AS BIGINT) END AS id_twitter,
    NULLIF(username, '') AS username,
    CASE compte_verifie WHEN '1' THEN true WHEN '0' THEN false END AS compte_verifie,
    CAST(try_strptime(NULLIF(date_creation_compte, ''), '%d/%m/%Y') AS DATE) AS date_creation_compte
  FROM candidats
)
SELECT id, id_twitter, username, nom, prenom FROM cand WHERE id_twitter IS NOT NULL
