WITH {{_chart}},
rows AS (SELECT f.*, trim(regexp_replace(lower(f.title), '[^\p{L}\p{N}]+', ' ', 'g')) AS title_key, trim(regexp_replace(lower(f.artist), '[^\p{L}\p{N}]+', ' ', 'g')) AS artist_key FROM flagged f)
SELECT r.year, count(*) AS chart_rows,
       count(*) FILTER (WHERE r.reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE r.reason IS NULL AND p.lyric_id IS NOT NULL) AS matched,
       count(*) FILTER (WHERE r.reason IS NULL AND p.lyric_id IS NOT NULL
                        AND p.raw_lyrics IS NOT NULL AND p.raw_lyrics <> '') AS with_lyrics
FROM rows r LEFT JOIN pages p ON r.reason IS NULL AND p.title_key = r.title_key AND p.artist_key = r.artist_key
GROUP BY r.year
