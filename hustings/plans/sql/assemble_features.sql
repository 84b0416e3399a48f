-- Ordered model feature names. DuckDB SQL over the raw tables.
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
),
params AS (SELECT MAX(CAST(try_strptime(NULLIF(date_premier_tour, ''), '%d/%m/%Y') AS DATE)) AS d, MAX(annee) AS test_year FROM contexte_elections),
mi AS (SELECT id_candidat, annee_election, nb_tweets_elec_period, nb_tweets_reserve_period, nb_tweets_last_week, nb_tweets_1st_concern, nb_tweets_2nd_concern, nb_tweets_3rd_concern, sum_likes_elec_period, max_likes_elec_period, avg_likes_elec_period, sum_likes_reserve_period, max_likes_reserve_period, avg_likes_reserve_period, sum_likes_last_week, max_likes_last_week, avg_likes_last_week, sum_likes_1st_concern, max_likes_1st_concern, avg_likes_1st_concern, sum_likes_2nd_concern, max_likes_2nd_concern, avg_likes_2nd_concern, sum_likes_3rd_concern, max_likes_3rd_concern, avg_likes_3rd_concern, sum_retweets_elec_period, max_retweets_elec_period, avg_retweets_elec_period, sum_retweets_reserve_period, max_retweets_reserve_period, avg_retweets_reserve_period, sum_retweets_last_week, max_retweets_last_week, avg_retweets_last_week, sum_retweets_1st_concern, max_retweets_1st_concern, avg_retweets_1st_concern, sum_retweets_2nd_concern, max_retweets_2nd_concern, avg_retweets_2nd_concern, sum_retweets_3rd_concern, max_retweets_3rd_concern, avg_retweets_3rd_concern, sexe, nom_derniere_election, sortant, dissident, parti_vainqueur_presidentielles, CAST(year(params.d) - year(date_naissance) - CASE WHEN month(params.d) < month(date_naissance) OR (month(params.d) = month(date_naissance) AND day(params.d) < day(date_naissance)) THEN 1 ELSE 0 END AS INTEGER) AS age, id_twitter IS NULL AS compte_twitter, CAST(COALESCE(GREATEST(date_diff('day', date_creation_compte, date_premier_tour), 0), 0) AS INTEGER) AS xp_twitter, CAST(resultat_election AS INTEGER) AS resultat_election FROM ft, params),
sp AS (SELECT CASE WHEN mi.annee_election = params.test_year THEN 'test' ELSE 'train' END AS split, mi.* FROM mi, params),
vals AS (
  SELECT 'sexe' AS "column", sexe AS level, split FROM sp
  UNION ALL SELECT 'nom_derniere_election', nom_derniere_election, split FROM sp
),
lv AS (SELECT "column", level, bool_or(split = 'train' AND level IS NOT NULL) AS seen_in_train FROM vals GROUP BY ALL),
kk AS (SELECT "column", COUNT(*) FILTER (WHERE seen_in_train) AS k FROM lv GROUP BY 1),
idx AS (
  SELECT lv."column", lv.level, lv.seen_in_train, kk.k,
    CAST(CASE WHEN lv.seen_in_train THEN row_number() OVER (PARTITION BY lv."column", lv.seen_in_train ORDER BY lv.level) - 1 ELSE kk.k END AS INTEGER) AS "index"
  FROM lv JOIN kk USING ("column")
),
names AS (
  SELECT CASE WHEN "column" = 'sexe' THEN 0 ELSE 1 END AS grp, "index" AS pos, "column" || '_' || level AS name FROM idx WHERE seen_in_train AND "index" >= 1
  UNION ALL SELECT 2, pos, name FROM (VALUES (0, 'age'), (1, 'avg_likes_1st_concern'), (2, 'avg_likes_2nd_concern'), (3, 'avg_likes_3rd_concern'), (4, 'avg_likes_elec_period'), (5, 'avg_likes_last_week'), (6, 'avg_likes_reserve_period'), (7, 'avg_retweets_1st_concern'), (8, 'avg_retweets_2nd_concern'), (9, 'avg_retweets_3rd_concern'), (10, 'avg_retweets_elec_period'), (11, 'avg_retweets_last_week'), (12, 'avg_retweets_reserve_period'), (13, 'compte_twitter'), (14, 'dissident'), (15, 'max_likes_1st_concern'), (16, 'max_likes_2nd_concern'), (17, 'max_likes_3rd_concern'), (18, 'max_likes_elec_period'), (19, 'max_likes_last_week'), (20, 'max_likes_reserve_period'), (21, 'max_retweets_1st_concern'), (22, 'max_retweets_2nd_concern'), (23, 'max_retweets_3rd_concern'), (24, 'max_retweets_elec_period'), (25, 'max_retweets_last_week'), (26, 'max_retweets_reserve_period'), (27, 'nb_tweets_1st_concern'), (28, 'nb_tweets_2nd_concern'), (29, 'nb_tweets_3rd_concern'), (30, 'nb_tweets_elec_period'), (31, 'nb_tweets_last_week'), (32, 'nb_tweets_reserve_period'), (33, 'parti_vainqueur_presidentielles'), (34, 'sortant'), (35, 'sum_likes_1st_concern'), (36, 'sum_likes_2nd_concern'), (37, 'sum_likes_3rd_concern'), (38, 'sum_likes_elec_period'), (39, 'sum_likes_last_week'), (40, 'sum_likes_reserve_period'), (41, 'sum_retweets_1st_concern'), (42, 'sum_retweets_2nd_concern'), (43, 'sum_retweets_3rd_concern'), (44, 'sum_retweets_elec_period'), (45, 'sum_retweets_last_week'), (46, 'sum_retweets_reserve_period'), (47, 'xp_twitter')) v(pos, name)
)
SELECT CAST(row_number() OVER (ORDER BY grp, pos) - 1 AS INTEGER) AS position, name FROM names
