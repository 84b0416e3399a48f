-- The party alias map. DuckDB SQL over the raw tables.
WITH alias AS (
  SELECT NULLIF(nom_annee_election, '') AS nom_annee_election, NULLIF(nom_derniere_election, '') AS nom_derniere_election
  FROM denomination_partis
)
SELECT * FROM alias
