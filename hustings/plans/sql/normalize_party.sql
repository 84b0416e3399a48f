-- Candidacies with their party's latest label. DuckDB SQL over the raw tables.
WITH candy AS (
  SELECT id, id_candidat, annee_election, NULLIF(nom_annee_election, '') AS nom_annee_election, code_departement,
    NULLIF(code_circonscription, '') AS code_circonscription,
    CASE sortant WHEN '1' THEN true WHEN '0' THEN false END AS sortant,
    CASE dissident WHEN '1' THEN true WHEN '0' THEN false END AS dissident,
    CASE resultat_election WHEN '1' THEN true WHEN '0' THEN false END AS resultat_election
  FROM affiliation_elections
), alias AS (
  SELECT NULLIF(nom_annee_election, '') AS nom_annee_election, NULLIF(nom_derniere_election, '') AS nom_derniere_election
  FROM denomination_partis
)
SELECT c.id, c.id_candidat, c.annee_election, c.nom_annee_election, a.nom_derniere_election
FROM candy c JOIN alias a ON c.nom_annee_election = a.nom_annee_election
