WITH {{_clean}}
SELECT * FROM clean
