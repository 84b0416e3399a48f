-- Candidates numbered in file order. DuckDB SQL over the raw tables.
SELECT id, CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS serial FROM candidats
