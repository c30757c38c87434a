SELECT lyric_id, CASE WHEN raw_lyrics IS NULL THEN NULL WHEN contains(raw_lyrics, chr(10)) THEN regexp_replace(raw_lyrics, '^[^\n]*\n', '') ELSE '' END AS body FROM lyrics_catalog
