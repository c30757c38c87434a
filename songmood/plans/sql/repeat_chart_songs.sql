WITH {{_chart}}
SELECT title_key, artist_key, count(DISTINCT year) AS n_years, count(*) AS n_rows,
       min(year) AS first_year, max(year) AS last_year, list_sort(list(DISTINCT region)) AS regions
FROM accepted GROUP BY title_key, artist_key HAVING count(DISTINCT year) >= 2
