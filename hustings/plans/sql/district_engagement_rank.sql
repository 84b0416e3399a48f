-- Candidates ranked by last-week likes per district and election. DuckDB SQL over the raw tables.
WITH cand AS (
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
),
m AS (
  SELECT a.annee_election, NULLIF(a.code_circonscription, '') AS code_circonscription, a.id_candidat,
    bool_or(COALESCE(CASE a.resultat_election WHEN '1' THEN true WHEN '0' THEN false END, false)) AS is_winner
  FROM affiliation_elections a
  JOIN denomination_partis dp ON NULLIF(a.nom_annee_election, '') = NULLIF(dp.nom_annee_election, '')
  JOIN elec e ON e.annee = a.annee_election
  JOIN cand c ON c.id = a.id_candidat
  GROUP BY ALL
),
j AS (SELECT m.*, COALESCE(stats.sum_likes_last_week, 0) AS sum_likes_last_week FROM m LEFT JOIN stats USING (id_candidat, annee_election))
SELECT annee_election, code_circonscription, id_candidat, sum_likes_last_week,
  CAST(row_number() OVER (PARTITION BY annee_election, code_circonscription ORDER BY sum_likes_last_week DESC, id_candidat) AS INTEGER) AS rank,
  is_winner
FROM j
