WITH {{_chart}}
SELECT a.entry_id, a.year, a.title, a.artist, p.lyric_id, p.raw_lyrics
FROM accepted a LEFT JOIN pages p USING (title_key, artist_key)
