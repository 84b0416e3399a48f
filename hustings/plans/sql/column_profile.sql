-- Type, non-null and null counts of every feature-table column. DuckDB SQL over the raw tables.
WITH ft AS (
WITH profile AS (
  WITH cand AS (
    SELECT id, NULLIF(prenom, '') AS prenom, NULLIF(nom, '') AS nom, NULLIF(sexe, '') AS sexe,
      CAST(try_strptime(NULLIF(date_naissance, ''), '%d/%m/%Y') AS DATE) AS date_naissance,
      CASE WHEN regexp_full_match(id_twitter, '[0-9]+') THEN TRY_CAST(id_twitter AS BIGINT) END AS id_twitter,
      CASE compte_verifie WHEN '1' THEN true WHEN '0' THEN false END AS compte_verifie,
      CAST(try_strptime(NULLIF(date_creation_compte, ''), '%d/%m/%Y') AS DATE) AS date_creation_compte
    FROM candidats
  ),
  elec AS (
    SELECT annee, CAST(try_strptime(NULLIF(date_premier_tour, ''), '%d/%m/%Y') AS DATE) AS date_premier_tour,
      NULLIF(parti_vainqueur_presidentielles, '') AS winner
    FROM contexte_elections
  )
  SELECT c.id AS id_candidat, c.prenom, c.nom, c.sexe, c.date_naissance, c.id_twitter, c.compte_verifie,
    c.date_creation_compte, a.annee_election, e.date_premier_tour, a.nom_annee_election,
    dp.nom_derniere_election,
    CASE sortant WHEN '1' THEN true WHEN '0' THEN false END AS sortant,
    CASE dissident WHEN '1' THEN true WHEN '0' THEN false END AS dissident,
    CASE WHEN NULLIF(dp.nom_derniere_election, '') = e.winner THEN 1 ELSE 0 END AS parti_vainqueur_presidentielles,
    CASE resultat_election WHEN '1' THEN true WHEN '0' THEN false END AS resultat_election
  FROM affiliation_elections a
  JOIN denomination_partis dp ON NULLIF(a.nom_annee_election, '') = NULLIF(dp.nom_annee_election, '')
  JOIN elec e ON e.annee = a.annee_election
  JOIN cand c ON c.id = a.id_candidat
),
cand AS (
  SELECT id, NULLIF(prenom, '') AS prenom, NULLIF(nom, '') AS nom,
    CASE WHEN regexp_full_match(id_twitter, '[0-9]+') THEN TRY_CAST(id_twitter AS BIGINT) END AS id_twitter
  FROM candidats
),
elec AS (
  SELECT annee, CAST(try_strptime(NULLIF(date_premier_tour, ''), '%d/%m/%Y') AS DATE) AS f,
    NULLIF(preoccupation1, '') AS c1, NULLIF(preoccupation2, '') AS c2, NULLIF(preoccupation3, '') AS c3
  FROM contexte_elections
),
anchor_keys AS (
  SELECT DISTINCT a.id_candidat, a.annee_election
  FROM affiliation_elections a
  JOIN denomination_partis dp ON NULLIF(a.nom_annee_election, '') = NULLIF(dp.nom_annee_election, '')
  JOIN elec e ON e.annee = a.annee_election
  JOIN cand c ON c.id = a.id_candidat
),
an AS (
  SELECT k.id_candidat, c.prenom, c.nom, c.id_twitter, k.annee_election, e.f, e.c1, e.c2, e.c3
  FROM anchor_keys k JOIN cand c ON c.id = k.id_candidat JOIN elec e ON e.annee = k.annee_election
),
posts AS (
  SELECT author_id,
    CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS tweet_id,
    MAX(public_metrics.like_count) AS likes, MAX(public_metrics.retweet_count) AS rts,
    CAST(timezone('UTC', MIN(created_at)) AS DATE) AS d, MIN(text) AS text
  FROM tweets_archives
  WHERE regexp_full_match(id, '[0-9]+')
  GROUP BY author_id, tweet_id
),
scoped AS (
  SELECT an.id_candidat, an.prenom, an.nom, an.id_twitter, an.annee_election, p.tweet_id, p.likes, p.rts,
    COALESCE(year(p.d) = an.annee_election, false) AS s_elec_period,
    COALESCE(p.d BETWEEN an.f - INTERVAL 21 DAY AND an.f, false) AS s_reserve_period,
    COALESCE(p.d BETWEEN an.f - INTERVAL 7 DAY AND an.f, false) AS s_last_week,
    COALESCE(year(p.d) = an.annee_election AND upper(p.text) LIKE '%' || upper(an.c1) || '%', false) AS s_c1_concern,
    COALESCE(year(p.d) = an.annee_election AND upper(p.text) LIKE '%' || upper(an.c2) || '%', false) AS s_c2_concern,
    COALESCE(year(p.d) = an.annee_election AND upper(p.text) LIKE '%' || upper(an.c3) || '%', false) AS s_c3_concern
  FROM an LEFT JOIN posts p ON p.author_id = an.id_twitter
),
stats AS (
SELECT id_candidat, annee_election,
  count(tweet_id) FILTER (WHERE s_elec_period) AS nb_tweets_elec_period,
  count(tweet_id) FILTER (WHERE s_reserve_period) AS nb_tweets_reserve_period,
  count(tweet_id) FILTER (WHERE s_last_week) AS nb_tweets_last_week,
  count(tweet_id) FILTER (WHERE s_c1_concern) AS nb_tweets_1st_concern,
  count(tweet_id) FILTER (WHERE s_c2_concern) AS nb_tweets_2nd_concern,
  count(tweet_id) FILTER (WHERE s_c3_concern) AS nb_tweets_3rd_concern,
  CAST(COALESCE(SUM(likes) FILTER (WHERE s_elec_period), 0) AS BIGINT) AS sum_likes_elec_period,
  CAST(COALESCE(MAX(likes) FILTER (WHERE s_elec_period), 0) AS BIGINT) AS max_likes_elec_period,
  CAST(COALESCE(ROUND(AVG(likes) FILTER (WHERE s_elec_period)), 0) AS BIGINT) AS avg_likes_elec_period,
  CAST(COALESCE(SUM(likes) FILTER (WHERE s_reserve_period), 0) AS BIGINT) AS sum_likes_reserve_period,
  CAST(COALESCE(MAX(likes) FILTER (WHERE s_reserve_period), 0) AS BIGINT) AS max_likes_reserve_period,
  CAST(COALESCE(ROUND(AVG(likes) FILTER (WHERE s_reserve_period)), 0) AS BIGINT) AS avg_likes_reserve_period,
  CAST(COALESCE(SUM(likes) FILTER (WHERE s_last_week), 0) AS BIGINT) AS sum_likes_last_week,
  CAST(COALESCE(MAX(likes) FILTER (WHERE s_last_week), 0) AS BIGINT) AS max_likes_last_week,
  CAST(COALESCE(ROUND(AVG(likes) FILTER (WHERE s_last_week)), 0) AS BIGINT) AS avg_likes_last_week,
  CAST(COALESCE(SUM(likes) FILTER (WHERE s_c1_concern), 0) AS BIGINT) AS sum_likes_1st_concern,
  CAST(COALESCE(MAX(likes) FILTER (WHERE s_c1_concern), 0) AS BIGINT) AS max_likes_1st_concern,
  CAST(COALESCE(ROUND(AVG(likes) FILTER (WHERE s_c1_concern)), 0) AS BIGINT) AS avg_likes_1st_concern,
  CAST(COALESCE(SUM(likes) FILTER (WHERE s_c2_concern), 0) AS BIGINT) AS sum_likes_2nd_concern,
  CAST(COALESCE(MAX(likes) FILTER (WHERE s_c2_concern), 0) AS BIGINT) AS max_likes_2nd_concern,
  CAST(COALESCE(ROUND(AVG(likes) FILTER (WHERE s_c2_concern)), 0) AS BIGINT) AS avg_likes_2nd_concern,
  CAST(COALESCE(SUM(likes) FILTER (WHERE s_c3_concern), 0) AS BIGINT) AS sum_likes_3rd_concern,
  CAST(COALESCE(MAX(likes) FILTER (WHERE s_c3_concern), 0) AS BIGINT) AS max_likes_3rd_concern,
  CAST(COALESCE(ROUND(AVG(likes) FILTER (WHERE s_c3_concern)), 0) AS BIGINT) AS avg_likes_3rd_concern,
  CAST(COALESCE(SUM(rts) FILTER (WHERE s_elec_period), 0) AS BIGINT) AS sum_retweets_elec_period,
  CAST(COALESCE(MAX(rts) FILTER (WHERE s_elec_period), 0) AS BIGINT) AS max_retweets_elec_period,
  CAST(COALESCE(ROUND(AVG(rts) FILTER (WHERE s_elec_period)), 0) AS BIGINT) AS avg_retweets_elec_period,
  CAST(COALESCE(SUM(rts) FILTER (WHERE s_reserve_period), 0) AS BIGINT) AS sum_retweets_reserve_period,
  CAST(COALESCE(MAX(rts) FILTER (WHERE s_reserve_period), 0) AS BIGINT) AS max_retweets_reserve_period,
  CAST(COALESCE(ROUND(AVG(rts) FILTER (WHERE s_reserve_period)), 0) AS BIGINT) AS avg_retweets_reserve_period,
  CAST(COALESCE(SUM(rts) FILTER (WHERE s_last_week), 0) AS BIGINT) AS sum_retweets_last_week,
  CAST(COALESCE(MAX(rts) FILTER (WHERE s_last_week), 0) AS BIGINT) AS max_retweets_last_week,
  CAST(COALESCE(ROUND(AVG(rts) FILTER (WHERE s_last_week)), 0) AS BIGINT) AS avg_retweets_last_week,
  CAST(COALESCE(SUM(rts) FILTER (WHERE s_c1_concern), 0) AS BIGINT) AS sum_retweets_1st_concern,
  CAST(COALESCE(MAX(rts) FILTER (WHERE s_c1_concern), 0) AS BIGINT) AS max_retweets_1st_concern,
  CAST(COALESCE(ROUND(AVG(rts) FILTER (WHERE s_c1_concern)), 0) AS BIGINT) AS avg_retweets_1st_concern,
  CAST(COALESCE(SUM(rts) FILTER (WHERE s_c2_concern), 0) AS BIGINT) AS sum_retweets_2nd_concern,
  CAST(COALESCE(MAX(rts) FILTER (WHERE s_c2_concern), 0) AS BIGINT) AS max_retweets_2nd_concern,
  CAST(COALESCE(ROUND(AVG(rts) FILTER (WHERE s_c2_concern)), 0) AS BIGINT) AS avg_retweets_2nd_concern,
  CAST(COALESCE(SUM(rts) FILTER (WHERE s_c3_concern), 0) AS BIGINT) AS sum_retweets_3rd_concern,
  CAST(COALESCE(MAX(rts) FILTER (WHERE s_c3_concern), 0) AS BIGINT) AS max_retweets_3rd_concern,
  CAST(COALESCE(ROUND(AVG(rts) FILTER (WHERE s_c3_concern)), 0) AS BIGINT) AS avg_retweets_3rd_concern
FROM scoped
GROUP BY id_candidat, annee_election
)
SELECT profile.*, COALESCE(stats.nb_tweets_elec_period, 0) AS nb_tweets_elec_period, COALESCE(stats.nb_tweets_reserve_period, 0) AS nb_tweets_reserve_period, COALESCE(stats.nb_tweets_last_week, 0) AS nb_tweets_last_week, COALESCE(stats.nb_tweets_1st_concern, 0) AS nb_tweets_1st_concern, COALESCE(stats.nb_tweets_2nd_concern, 0) AS nb_tweets_2nd_concern, COALESCE(stats.nb_tweets_3rd_concern, 0) AS nb_tweets_3rd_concern, COALESCE(stats.sum_likes_elec_period, 0) AS sum_likes_elec_period, COALESCE(stats.max_likes_elec_period, 0) AS max_likes_elec_period, COALESCE(stats.avg_likes_elec_period, 0) AS avg_likes_elec_period, COALESCE(stats.sum_likes_reserve_period, 0) AS sum_likes_reserve_period, COALESCE(stats.max_likes_reserve_period, 0) AS max_likes_reserve_period, COALESCE(stats.avg_likes_reserve_period, 0) AS avg_likes_reserve_period, COALESCE(stats.sum_likes_last_week, 0) AS sum_likes_last_week, COALESCE(stats.max_likes_last_week, 0) AS max_likes_last_week, COALESCE(stats.avg_likes_last_week, 0) AS avg_likes_last_week, COALESCE(stats.sum_likes_1st_concern, 0) AS sum_likes_1st_concern, COALESCE(stats.max_likes_1st_concern, 0) AS max_likes_1st_concern, COALESCE(stats.avg_likes_1st_concern, 0) AS avg_likes_1st_concern, COALESCE(stats.sum_likes_2nd_concern, 0) AS sum_likes_2nd_concern, COALESCE(stats.max_likes_2nd_concern, 0) AS max_likes_2nd_concern, COALESCE(stats.avg_likes_2nd_concern, 0) AS avg_likes_2nd_concern, COALESCE(stats.sum_likes_3rd_concern, 0) AS sum_likes_3rd_concern, COALESCE(stats.max_likes_3rd_concern, 0) AS max_likes_3rd_concern, COALESCE(stats.avg_likes_3rd_concern, 0) AS avg_likes_3rd_concern, COALESCE(stats.sum_retweets_elec_period, 0) AS sum_retweets_elec_period, COALESCE(stats.max_retweets_elec_period, 0) AS max_retweets_elec_period, COALESCE(stats.avg_retweets_elec_period, 0) AS avg_retweets_elec_period, COALESCE(stats.sum_retweets_reserve_period, 0) AS sum_retweets_reserve_period, COALESCE(stats.max_retweets_reserve_period, 0) AS max_retweets_reserve_period, COALESCE(stats.avg_retweets_reserve_period, 0) AS avg_retweets_reserve_period, COALESCE(stats.sum_retweets_last_week, 0) AS sum_retweets_last_week, COALESCE(stats.max_retweets_last_week, 0) AS max_retweets_last_week, COALESCE(stats.avg_retweets_last_week, 0) AS avg_retweets_last_week, COALESCE(stats.sum_retweets_1st_concern, 0) AS sum_retweets_1st_concern, COALESCE(stats.max_retweets_1st_concern, 0) AS max_retweets_1st_concern, COALESCE(stats.avg_retweets_1st_concern, 0) AS avg_retweets_1st_concern, COALESCE(stats.sum_retweets_2nd_concern, 0) AS sum_retweets_2nd_concern, COALESCE(stats.max_retweets_2nd_concern, 0) AS max_retweets_2nd_concern, COALESCE(stats.avg_retweets_2nd_concern, 0) AS avg_retweets_2nd_concern, COALESCE(stats.sum_retweets_3rd_concern, 0) AS sum_retweets_3rd_concern, COALESCE(stats.max_retweets_3rd_concern, 0) AS max_retweets_3rd_concern, COALESCE(stats.avg_retweets_3rd_concern, 0) AS avg_retweets_3rd_concern
FROM profile LEFT JOIN stats USING (id_candidat, annee_election)
)
SELECT 'id_candidat' AS "column", 'bigint' AS data_type, COUNT(id_candidat) AS non_null, COUNT(*) - COUNT(id_candidat) AS nulls FROM ft
UNION ALL
SELECT 'prenom' AS "column", 'string' AS data_type, COUNT(prenom) AS non_null, COUNT(*) - COUNT(prenom) AS nulls FROM ft
UNION ALL
SELECT 'nom' AS "column", 'string' AS data_type, COUNT(nom) AS non_null, COUNT(*) - COUNT(nom) AS nulls FROM ft
UNION ALL
SELECT 'sexe' AS "column", 'string' AS data_type, COUNT(sexe) AS non_null, COUNT(*) - COUNT(sexe) AS nulls FROM ft
UNION ALL
SELECT 'date_naissance' AS "column", 'date' AS data_type, COUNT(date_naissance) AS non_null, COUNT(*) - COUNT(date_naissance) AS nulls FROM ft
UNION ALL
SELECT 'id_twitter' AS "column", 'bigint' AS data_type, COUNT(id_twitter) AS non_null, COUNT(*) - COUNT(id_twitter) AS nulls FROM ft
UNION ALL
SELECT 'compte_verifie' AS "column", 'boolean' AS data_type, COUNT(compte_verifie) AS non_null, COUNT(*) - COUNT(compte_verifie) AS nulls FROM ft
UNION ALL
SELECT 'date_creation_compte' AS "column", 'date' AS data_type, COUNT(date_creation_compte) AS non_null, COUNT(*) - COUNT(date_creation_compte) AS nulls FROM ft
UNION ALL
SELECT 'annee_election' AS "column", 'int' AS data_type, COUNT(annee_election) AS non_null, COUNT(*) - COUNT(annee_election) AS nulls FROM ft
UNION ALL
SELECT 'date_premier_tour' AS "column", 'date' AS data_type, COUNT(date_premier_tour) AS non_null, COUNT(*) - COUNT(date_premier_tour) AS nulls FROM ft
UNION ALL
SELECT 'nom_annee_election' AS "column", 'string' AS data_type, COUNT(nom_annee_election) AS non_null, COUNT(*) - COUNT(nom_annee_election) AS nulls FROM ft
UNION ALL
SELECT 'nom_derniere_election' AS "column", 'string' AS data_type, COUNT(nom_derniere_election) AS non_null, COUNT(*) - COUNT(nom_derniere_election) AS nulls FROM ft
UNION ALL
SELECT 'sortant' AS "column", 'boolean' AS data_type, COUNT(sortant) AS non_null, COUNT(*) - COUNT(sortant) AS nulls FROM ft
UNION ALL
SELECT 'dissident' AS "column", 'boolean' AS data_type, COUNT(dissident) AS non_null, COUNT(*) - COUNT(dissident) AS nulls FROM ft
UNION ALL
SELECT 'parti_vainqueur_presidentielles' AS "column", 'int' AS data_type, COUNT(parti_vainqueur_presidentielles) AS non_null, COUNT(*) - COUNT(parti_vainqueur_presidentielles) AS nulls FROM ft
UNION ALL
SELECT 'resultat_election' AS "column", 'boolean' AS data_type, COUNT(resultat_election) AS non_null, COUNT(*) - COUNT(resultat_election) AS nulls FROM ft
UNION ALL
SELECT 'nb_tweets_elec_period' AS "column", 'bigint' AS data_type, COUNT(nb_tweets_elec_period) AS non_null, COUNT(*) - COUNT(nb_tweets_elec_period) AS nulls FROM ft
UNION ALL
SELECT 'nb_tweets_reserve_period' AS "column", 'bigint' AS data_type, COUNT(nb_tweets_reserve_period) AS non_null, COUNT(*) - COUNT(nb_tweets_reserve_period) AS nulls FROM ft
UNION ALL
SELECT 'nb_tweets_last_week' AS "column", 'bigint' AS data_type, COUNT(nb_tweets_last_week) AS non_null, COUNT(*) - COUNT(nb_tweets_last_week) AS nulls FROM ft
UNION ALL
SELECT 'nb_tweets_1st_concern' AS "column", 'bigint' AS data_type, COUNT(nb_tweets_1st_concern) AS non_null, COUNT(*) - COUNT(nb_tweets_1st_concern) AS nulls FROM ft
UNION ALL
SELECT 'nb_tweets_2nd_concern' AS "column", 'bigint' AS data_type, COUNT(nb_tweets_2nd_concern) AS non_null, COUNT(*) - COUNT(nb_tweets_2nd_concern) AS nulls FROM ft
UNION ALL
SELECT 'nb_tweets_3rd_concern' AS "column", 'bigint' AS data_type, COUNT(nb_tweets_3rd_concern) AS non_null, COUNT(*) - COUNT(nb_tweets_3rd_concern) AS nulls FROM ft
UNION ALL
SELECT 'sum_likes_elec_period' AS "column", 'bigint' AS data_type, COUNT(sum_likes_elec_period) AS non_null, COUNT(*) - COUNT(sum_likes_elec_period) AS nulls FROM ft
UNION ALL
SELECT 'max_likes_elec_period' AS "column", 'bigint' AS data_type, COUNT(max_likes_elec_period) AS non_null, COUNT(*) - COUNT(max_likes_elec_period) AS nulls FROM ft
UNION ALL
SELECT 'avg_likes_elec_period' AS "column", 'bigint' AS data_type, COUNT(avg_likes_elec_period) AS non_null, COUNT(*) - COUNT(avg_likes_elec_period) AS nulls FROM ft
UNION ALL
SELECT 'sum_likes_reserve_period' AS "column", 'bigint' AS data_type, COUNT(sum_likes_reserve_period) AS non_null, COUNT(*) - COUNT(sum_likes_reserve_period) AS nulls FROM ft
UNION ALL
SELECT 'max_likes_reserve_period' AS "column", 'bigint' AS data_type, COUNT(max_likes_reserve_period) AS non_null, COUNT(*) - COUNT(max_likes_reserve_period) AS nulls FROM ft
UNION ALL
SELECT 'avg_likes_reserve_period' AS "column", 'bigint' AS data_type, COUNT(avg_likes_reserve_period) AS non_null, COUNT(*) - COUNT(avg_likes_reserve_period) AS nulls FROM ft
UNION ALL
SELECT 'sum_likes_last_week' AS "column", 'bigint' AS data_type, COUNT(sum_likes_last_week) AS non_null, COUNT(*) - COUNT(sum_likes_last_week) AS nulls FROM ft
UNION ALL
SELECT 'max_likes_last_week' AS "column", 'bigint' AS data_type, COUNT(max_likes_last_week) AS non_null, COUNT(*) - COUNT(max_likes_last_week) AS nulls FROM ft
UNION ALL
SELECT 'avg_likes_last_week' AS "column", 'bigint' AS data_type, COUNT(avg_likes_last_week) AS non_null, COUNT(*) - COUNT(avg_likes_last_week) AS nulls FROM ft
UNION ALL
SELECT 'sum_likes_1st_concern' AS "column", 'bigint' AS data_type, COUNT(sum_likes_1st_concern) AS non_null, COUNT(*) - COUNT(sum_likes_1st_concern) AS nulls FROM ft
UNION ALL
SELECT 'max_likes_1st_concern' AS "column", 'bigint' AS data_type, COUNT(max_likes_1st_concern) AS non_null, COUNT(*) - COUNT(max_likes_1st_concern) AS nulls FROM ft
UNION ALL
SELECT 'avg_likes_1st_concern' AS "column", 'bigint' AS data_type, COUNT(avg_likes_1st_concern) AS non_null, COUNT(*) - COUNT(avg_likes_1st_concern) AS nulls FROM ft
UNION ALL
SELECT 'sum_likes_2nd_concern' AS "column", 'bigint' AS data_type, COUNT(sum_likes_2nd_concern) AS non_null, COUNT(*) - COUNT(sum_likes_2nd_concern) AS nulls FROM ft
UNION ALL
SELECT 'max_likes_2nd_concern' AS "column", 'bigint' AS data_type, COUNT(max_likes_2nd_concern) AS non_null, COUNT(*) - COUNT(max_likes_2nd_concern) AS nulls FROM ft
UNION ALL
SELECT 'avg_likes_2nd_concern' AS "column", 'bigint' AS data_type, COUNT(avg_likes_2nd_concern) AS non_null, COUNT(*) - COUNT(avg_likes_2nd_concern) AS nulls FROM ft
UNION ALL
SELECT 'sum_likes_3rd_concern' AS "column", 'bigint' AS data_type, COUNT(sum_likes_3rd_concern) AS non_null, COUNT(*) - COUNT(sum_likes_3rd_concern) AS nulls FROM ft
UNION ALL
SELECT 'max_likes_3rd_concern' AS "column", 'bigint' AS data_type, COUNT(max_likes_3rd_concern) AS non_null, COUNT(*) - COUNT(max_likes_3rd_concern) AS nulls FROM ft
UNION ALL
SELECT 'avg_likes_3rd_concern' AS "column", 'bigint' AS data_type, COUNT(avg_likes_3rd_concern) AS non_null, COUNT(*) - COUNT(avg_likes_3rd_concern) AS nulls FROM ft
UNION ALL
SELECT 'sum_retweets_elec_period' AS "column", 'bigint' AS data_type, COUNT(sum_retweets_elec_period) AS non_null, COUNT(*) - COUNT(sum_retweets_elec_period) AS nulls FROM ft
UNION ALL
SELECT 'max_retweets_elec_period' AS "column", 'bigint' AS data_type, COUNT(max_retweets_elec_period) AS non_null, COUNT(*) - COUNT(max_retweets_elec_period) AS nulls FROM ft
UNION ALL
SELECT 'avg_retweets_elec_period' AS "column", 'bigint' AS data_type, COUNT(avg_retweets_elec_period) AS non_null, COUNT(*) - COUNT(avg_retweets_elec_period) AS nulls FROM ft
UNION ALL
SELECT 'sum_retweets_reserve_period' AS "column", 'bigint' AS data_type, COUNT(sum_retweets_reserve_period) AS non_null, COUNT(*) - COUNT(sum_retweets_reserve_period) AS nulls FROM ft
UNION ALL
SELECT 'max_retweets_reserve_period' AS "column", 'bigint' AS data_type, COUNT(max_retweets_reserve_period) AS non_null, COUNT(*) - COUNT(max_retweets_reserve_period) AS nulls FROM ft
UNION ALL
SELECT 'avg_retweets_reserve_period' AS "column", 'bigint' AS data_type, COUNT(avg_retweets_reserve_period) AS non_null, COUNT(*) - COUNT(avg_retweets_reserve_period) AS nulls FROM ft
UNION ALL
SELECT 'sum_retweets_last_week' AS "column", 'bigint' AS data_type, COUNT(sum_retweets_last_week) AS non_null, COUNT(*) - COUNT(sum_retweets_last_week) AS nulls FROM ft
UNION ALL
SELECT 'max_retweets_last_week' AS "column", 'bigint' AS data_type, COUNT(max_retweets_last_week) AS non_null, COUNT(*) - COUNT(max_retweets_last_week) AS nulls FROM ft
UNION ALL
SELECT 'avg_retweets_last_week' AS "column", 'bigint' AS data_type, COUNT(avg_retweets_last_week) AS non_null, COUNT(*) - COUNT(avg_retweets_last_week) AS nulls FROM ft
UNION ALL
SELECT 'sum_retweets_1st_concern' AS "column", 'bigint' AS data_type, COUNT(sum_retweets_1st_concern) AS non_null, COUNT(*) - COUNT(sum_retweets_1st_concern) AS nulls FROM ft
UNION ALL
SELECT 'max_retweets_1st_concern' AS "column", 'bigint' AS data_type, COUNT(max_retweets_1st_concern) AS non_null, COUNT(*) - COUNT(max_retweets_1st_concern) AS nulls FROM ft
UNION ALL
SELECT 'avg_retweets_1st_concern' AS "column", 'bigint' AS data_type, COUNT(avg_retweets_1st_concern) AS non_null, COUNT(*) - COUNT(avg_retweets_1st_concern) AS nulls FROM ft
UNION ALL
SELECT 'sum_retweets_2nd_concern' AS "column", 'bigint' AS data_type, COUNT(sum_retweets_2nd_concern) AS non_null, COUNT(*) - COUNT(sum_retweets_2nd_concern) AS nulls FROM ft
UNION ALL
SELECT 'max_retweets_2nd_concern' AS "column", 'bigint' AS data_type, COUNT(max_retweets_2nd_concern) AS non_null, COUNT(*) - COUNT(max_retweets_2nd_concern) AS nulls FROM ft
UNION ALL
SELECT 'avg_retweets_2nd_concern' AS "column", 'bigint' AS data_type, COUNT(avg_retweets_2nd_concern) AS non_null, COUNT(*) - COUNT(avg_retweets_2nd_concern) AS nulls FROM ft
UNION ALL
SELECT 'sum_retweets_3rd_concern' AS "column", 'bigint' AS data_type, COUNT(sum_retweets_3rd_concern) AS non_null, COUNT(*) - COUNT(sum_retweets_3rd_concern) AS nulls FROM ft
UNION ALL
SELECT 'max_retweets_3rd_concern' AS "column", 'bigint' AS data_type, COUNT(max_retweets_3rd_concern) AS non_null, COUNT(*) - COUNT(max_retweets_3rd_concern) AS nulls FROM ft
UNION ALL
SELECT 'avg_retweets_3rd_concern' AS "column", 'bigint' AS data_type, COUNT(avg_retweets_3rd_concern) AS non_null, COUNT(*) - COUNT(avg_retweets_3rd_concern) AS nulls FROM ft
