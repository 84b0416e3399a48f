-- Distinct (candidate, election year) anchors. DuckDB SQL over the raw tables.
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
), candy AS (
  SELECT id, id_candidat, annee_election, NULLIF(nom_annee_election, '') AS nom_annee_election, code_departement,
    NULLIF(code_circonscription, '') AS code_circonscription,
    CASE sortant WHEN '1' THEN true WHEN '0' THEN false END AS sortant,
    CASE dissident WHEN '1' THEN true WHEN '0' THEN false END AS dissident,
    CASE resultat_election WHEN '1' THEN true WHEN '0' THEN false END AS resultat_election
  FROM affiliation_elections
), alias AS (
  SELECT NULLIF(nom_annee_election, '') AS nom_annee_election, NULLIF(nom_derniere_election, '') AS nom_derniere_election
  FROM denomination_partis
),
keys AS (
  SELECT DISTINCT c.id_candidat, c.annee_election FROM candy c
  JOIN alias a ON c.nom_annee_election = a.nom_annee_election
  JOIN elec e ON e.annee = c.annee_election
  JOIN cand ON cand.id = c.id_candidat
)
SELECT k.id_candidat, cand.prenom, cand.nom, cand.id_twitter, k.annee_election, e.f AS date_premier_tour,
  e.c1 AS preoccupation1, e.c2 AS preoccupation2, e.c3 AS preoccupation3
FROM keys k JOIN cand ON cand.id = k.id_candidat JOIN elec e ON e.annee = k.annee_election
