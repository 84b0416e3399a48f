-- The typed election table. DuckDB SQL over the raw tables.
SELECT annee, CAST(try_strptime(NULLIF(date_premier_tour, ''), '%d/%m/%Y') AS DATE) AS date_premier_tour,
  NULLIF(parti_vainqueur_presidentielles, '') AS parti_vainqueur_presidentielles,
  NULLIF(preoccupation1, '') AS preoccupation1, NULLIF(preoccupation2, '') AS preoccupation2,
  NULLIF(preoccupation3, '') AS preoccupation3
FROM contexte_elections
