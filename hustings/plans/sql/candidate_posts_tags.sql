-- Candidates, posts and tags with gaps kept. DuckDB SQL over the raw tables.
WITH cand AS (
  SELECT id, NULLIF(prenom, '') AS prenom, NULLIF(nom, '') AS nom, NULLIF(sexe, '') AS sexe,
    CAST(try_strptime(NULLIF(date_naissance, ''), '%d/%m/%Y') AS DATE) AS date_naissance,
    CASE WHEN regexp_full_match(id_twitter, '[0-9]+') THEN TRY_CAST(id_twitter AS BIGINT) END AS id_twitter,
    NULLIF(username, '') AS username,
    CASE compte_verifie WHEN '1' THEN true WHEN '0' THEN false END AS compte_verifie,
    CAST(try_strptime(NULLIF(date_creation_compte, ''), '%d/%m/%Y') AS DATE) AS date_creation_compte
  FROM candidats
),
pt AS (
  SELECT author_id, CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS tweet_id, list_distinct(flatten(list(COALESCE(list_transform(entities.hashtags, lambda h: upper(h.tag)), [])))) AS tags
  FROM tweets_archives WHERE CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS BIGINT) END IS NOT NULL AND author_id IS NOT NULL GROUP BY 1, 2
),
rows AS (SELECT author_id, tweet_id, CASE WHEN len(tags) = 0 THEN [NULL] ELSE tags END AS tags FROM pt),
ex AS (SELECT author_id, tweet_id, unnest(tags) AS tag FROM rows)
SELECT cand.id, cand.id_twitter, ex.tweet_id, ex.tag FROM cand LEFT JOIN ex ON ex.author_id = cand.id_twitter
