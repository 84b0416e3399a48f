-- Distinct landed posts per account and UTC day. DuckDB SQL over the raw tables.
SELECT p.id_twitter, CAST(timezone('UTC', d.created_at) AS DATE) AS day, COUNT(DISTINCT d.id) AS posts
FROM (SELECT id_twitter, unnest(data) AS d FROM pages_api) p WHERE d.id IS NOT NULL GROUP BY 1, 2
