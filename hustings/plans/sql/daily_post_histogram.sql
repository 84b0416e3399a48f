-- Rows per archive per UTC day. DuckDB SQL over the raw tables.
SELECT archive, CAST(timezone('UTC', created_at) AS DATE) AS day, COUNT(*) AS posts FROM tweets_archives GROUP BY 1, 2
