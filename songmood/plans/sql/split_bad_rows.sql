-- Every chart row with its rejection reason.
WITH {{_chart}}
SELECT entry_id, year, title, artist, reason IS NULL AS accepted, reason FROM flagged
