-- Archived rows inside their collection window. DuckDB SQL over the raw tables.
WITH elec AS (
  SELECT annee, CAST(try_strptime(NULLIF(date_premier_tour, ''), '%d/%m/%Y') AS DATE) AS f,
    CAST(try_strptime(NULLIF(date_premier_tour, ''), '%d/%m/%Y') AS TIMESTAMP) - INTERVAL 62 DAY AS window_start,
    CAST(try_strptime(NULLIF(date_premier_tour, ''), '%d/%m/%Y') AS TIMESTAMP) - INTERVAL 1 SECOND AS window_end,
    NULLIF(parti_vainqueur_presidentielles, '') AS winner,
    NULLIF(preoccupation1, '') AS c1, NULLIF(preoccupation2, '') AS c2, NULLIF(preoccupation3, '') AS c3
  FROM contexte_elections WHERE annee IS NOT NULL
)
SELECT t.archive, t.id, t.created_at FROM tweets_archives t JOIN elec e ON e.annee = TRY_CAST(regexp_replace(string_split(t.archive, '__')[-1], '\.json$', '') AS INTEGER)
WHERE timezone('UTC', t.created_at) BETWEEN e.window_start AND e.window_end
