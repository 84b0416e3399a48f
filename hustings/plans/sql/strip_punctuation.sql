-- Texts without ASCII punctuation. DuckDB SQL over the raw tables.
SELECT archive, id, regexp_replace(text, '[!-/:-@\[-`{-~]', '', 'g') AS clean_text FROM tweets_archives
