-- People across the official result lists. DuckDB SQL over the raw tables.
WITH RECURSIVE lines AS (
  SELECT id, annee, date_naissance AS birth, regexp_replace(strip_accents(upper(prenom)), '[^\p{L}]', '', 'g') AS p, regexp_replace(strip_accents(upper(nom)), '[^\p{L}]', '', 'g') AS n FROM resultats_officiels
), links AS (
  SELECT DISTINCT a.id AS a, b.id AS b FROM lines a JOIN lines b
    ON a.birth = b.birth AND levenshtein(a.p, b.p) <= 1 AND levenshtein(a.n, b.n) <= 1
), reached AS (
  SELECT id AS a, id AS b FROM lines UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
), people AS (SELECT a AS id, MIN(b) AS person_id FROM reached GROUP BY a),
years AS (SELECT person_id, COUNT(DISTINCT annee) AS n FROM people JOIN lines USING (id) GROUP BY person_id)
SELECT id, person_id, CAST(n AS INTEGER) AS elections FROM people JOIN years USING (person_id)
