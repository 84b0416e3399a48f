-- Candidates and account coverage. DuckDB SQL over the raw tables.
SELECT COUNT(*) AS candidates,
  COUNT(*) FILTER (WHERE id_twitter IS NOT NULL AND id_twitter <> '') AS with_account,
  COUNT(*) FILTER (WHERE regexp_full_match(id_twitter, '[0-9]+') AND TRY_CAST(id_twitter AS BIGINT) IS NOT NULL) AS with_usable_account
FROM candidats
