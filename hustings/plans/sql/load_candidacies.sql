-- The typed candidacy table. DuckDB SQL over the raw tables.
WITH candy AS (
  SELECT id, id_candidat, annee_election, NULLIF(nom_annee_election, '') AS nom_annee_election, code_departement,
    NULLIF(code_circonscription, '') AS code_circonscription,
    CASE sortant WHEN '1' THEN true WHEN '0' THEN false END AS sortant,
    CASE dissident WHEN '1' THEN true WHEN '0' THEN false END AS dissident,
    CASE resultat_election WHEN '1' THEN true WHEN '0' THEN false END AS resultat_election
  FROM affiliation_elections
)
SELECT * FROM candy
