token_lists AS (
  SELECT lyric_id, list_transform(list_filter(list_filter(string_split_regex(lyrics, '[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+'), lambda x: x <> ''), lambda x: length(x) > 1), lambda w: CASE WHEN regexp_full_match(w, '[^[:punct:]]{2,}(?:\?\!\?\!|\!\?\!\?|\!\!\!|\?\?\?|\?\!\?|\!\?\!|\!\!|\?\?|\.|\!|\?|\,|\;|\:|\-|''|\")') THEN regexp_extract(w, '^([^[:punct:]]{2,})(?:\?\!\?\!|\!\?\!\?|\!\!\!|\?\?\?|\?\!\?|\!\?\!|\!\!|\?\?|\.|\!|\?|\,|\;|\:|\-|''|\")$', 1) WHEN regexp_full_match(w, '(?:\?\!\?\!|\!\?\!\?|\!\!\!|\?\?\?|\?\!\?|\!\?\!|\!\!|\?\?|\.|\!|\?|\,|\;|\:|\-|''|\")[^[:punct:]]{2,}') THEN regexp_extract(w, '^(?:\?\!\?\!|\!\?\!\?|\!\!\!|\?\?\?|\?\!\?|\!\?\!|\!\!|\?\?|\.|\!|\?|\,|\;|\:|\-|''|\")([^[:punct:]]{2,})$', 1) ELSE w END) AS ts
  FROM score_input
),
tokens AS (SELECT lyric_id, CAST(generate_subscripts(ts, 1) AS INTEGER) AS i, unnest(ts) AS tok FROM token_lists)