-- Time and text of every archived row. DuckDB SQL over the raw tables.
SELECT strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M:%S') || '+00:00' AS "Time", text AS "Text" FROM tweets_archives
