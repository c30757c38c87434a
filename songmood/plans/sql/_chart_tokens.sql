{{_chart_songs}},
year_tokens AS (SELECT c.year, c.entry_id, lower(t.tok) AS token FROM chart_rows c JOIN tokens t USING (lyric_id))