-- Civil status, party and context of each candidacy, in DuckDB SQL.
WITH cand AS (
  SELECT id, NULLIF(prenom, '') AS prenom, NULLIF(nom, '') AS nom, NULLIF(sexe, '') AS sexe,
    CAST(try_strptime(NULLIF(date_naissance, ''), '%d/%m/%Y') AS DATE) AS date_naissance,
    CASE WHEN regexp_full_match(id_twitter, '[0-9]+') THEN TRY_CAST(id_twitter AS BIGINT) END AS id_twitter,
    CASE compte_verifie WHEN '1' THEN true WHEN '0' THEN false END AS compte_verifie,
    CAST(try_strptime(NULLIF(date_creation_compte, ''), '%d/%m/%Y') AS DATE) AS date_creation_compte
  FROM candidats
),
elec AS (
  SELECT annee, CAST(try_strptime(NULLIF(date_premier_tour, ''), '%d/%m/%Y') AS DATE) AS date_premier_tour,
    NULLIF(parti_vainqueur_presidentielles, '') AS winner
  FROM contexte_elections
)
SELECT c.id AS id_candidat, c.prenom, c.nom, c.sexe, c.date_naissance, c.id_twitter, c.compte_verifie,
  c.date_creation_compte, a.annee_election, e.date_premier_tour, a.nom_annee_election,
  dp.nom_derniere_election,
  CASE sortant WHEN '1' THEN true WHEN '0' THEN false END AS sortant,
  CASE dissident WHEN '1' THEN true WHEN '0' THEN false END AS dissident,
  CASE WHEN NULLIF(dp.nom_derniere_election, '') = e.winner THEN 1 ELSE 0 END AS parti_vainqueur_presidentielles,
  CASE resultat_election WHEN '1' THEN true WHEN '0' THEN false END AS resultat_election
FROM affiliation_elections a
JOIN denomination_partis dp ON NULLIF(a.nom_annee_election, '') = NULLIF(dp.nom_annee_election, '')
JOIN elec e ON e.annee = a.annee_election
JOIN cand c ON c.id = a.id_candidat
