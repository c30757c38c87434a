WITH {{_chart}}
SELECT * FROM pages
