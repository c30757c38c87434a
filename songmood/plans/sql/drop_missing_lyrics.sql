SELECT lyric_id, title, artist, raw_lyrics FROM lyrics_catalog
WHERE raw_lyrics IS NOT NULL AND raw_lyrics <> ''
