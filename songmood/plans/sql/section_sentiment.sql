-- Compound of each tagged section of each found page.
WITH found AS (
  SELECT lyric_id, CASE WHEN contains(raw_lyrics, chr(10)) THEN regexp_replace(raw_lyrics, '^[^\n]*\n', '') ELSE '' END AS body FROM lyrics_catalog
  WHERE raw_lyrics IS NOT NULL AND raw_lyrics <> ''
),
lines AS (
  SELECT lyric_id, ln, replace(line, chr(13), '') AS line
  FROM (SELECT lyric_id, unnest(string_split(body, chr(10))) AS line,
               generate_subscripts(string_split(body, chr(10)), 1) AS ln FROM found)
),
marked AS (
  SELECT *, regexp_replace(line, '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS t,
         (starts_with(regexp_replace(line, '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '[') AND ends_with(regexp_replace(line, '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), ']') AND length(regexp_replace(line, '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g')) >= 2) AS is_tag
  FROM lines
),
numbered AS (
  SELECT *, sum(CASE WHEN is_tag THEN 1 ELSE 0 END)
              OVER (PARTITION BY lyric_id ORDER BY ln ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sec
  FROM marked
),
sections AS (
  SELECT lyric_id, sec,
         max(CASE WHEN is_tag THEN regexp_replace(split_part(substr(t, 2, length(t) - 2), ':', 1), '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g') END) AS tag,
         coalesce(string_agg(line, ' ' ORDER BY ln) FILTER (WHERE NOT is_tag), '') AS text,
         count(*) FILTER (WHERE NOT is_tag AND regexp_matches(line, '[^\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]')) AS content
  FROM numbered GROUP BY lyric_id, sec
),
pre AS (SELECT lyric_id, max(CASE WHEN sec = 0 AND content > 0 THEN 1 ELSE 0 END) AS has_pre FROM sections GROUP BY lyric_id),
kept AS (
  SELECT s.lyric_id, s.tag, s.text, s.sec + p.has_pre AS section_no
  FROM sections s JOIN pre p USING (lyric_id) WHERE s.sec > 0 OR s.content > 0
),
score_input AS (SELECT lyric_id * 100000 + section_no AS lyric_id, text AS lyrics FROM kept),
{{_scores}}
SELECT k.lyric_id, CAST(k.section_no AS INTEGER) AS section_no, k.tag,
       CAST(len(list_filter(string_split_regex(k.text, '[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+'), lambda x: x <> '')) AS INTEGER) AS n_words,
       s.sentiment_compound AS compound
FROM kept k JOIN scores s ON s.lyric_id = k.lyric_id * 100000 + k.section_no
