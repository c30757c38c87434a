WITH {{_explode}}
SELECT * FROM exploded
