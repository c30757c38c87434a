SELECT token, count(*) AS lines, count(DISTINCT mean) AS distinct_means,
       arg_min(mean, line_no) AS first_mean, arg_max(mean, line_no) AS last_mean
FROM valence_lexicon WHERE mean IS NOT NULL GROUP BY token HAVING count(*) >= 2
