clean AS (
  SELECT lyric_id, title, artist, regexp_replace(replace(CASE WHEN raw_lyrics IS NULL THEN NULL WHEN contains(raw_lyrics, chr(10)) THEN regexp_replace(raw_lyrics, '^[^\n]*\n', '') ELSE '' END, chr(10), ' '), '\[[^\]]*\]', '', 'g') AS lyrics
  FROM lyrics_catalog WHERE raw_lyrics IS NOT NULL AND raw_lyrics <> ''
)