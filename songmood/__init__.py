"""songmood: lyric sentiment analytics on Spark.

Reads chart listings, playlist snapshots, a lyrics catalog and a valence
lexicon; cleans lyrics, scores songs and words with a rule-based valence
model expressed as DataFrame operations, and summarizes the scores over
time, in batch or on a stream of new releases.
"""

__version__ = "0.3.0"
