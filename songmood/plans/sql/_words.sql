word_lists AS (SELECT lyric_id, list_filter(string_split_regex(lyrics, '[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+'), lambda x: x <> '') AS ws FROM clean),
words AS (SELECT lyric_id, CAST(generate_subscripts(ws, 1) AS INTEGER) AS pos, unnest(ws) AS word FROM word_lists)