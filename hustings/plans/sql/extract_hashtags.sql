-- Upper-cased hashtag lists. DuckDB SQL over the raw tables.
SELECT archive, id, COALESCE(list_transform(entities.hashtags, lambda h: upper(h.tag)), []) AS tags FROM tweets_archives
