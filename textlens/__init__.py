"""textlens: review-sentiment analytics on Spark.

Cleans and lemmatises review text, splits it reproducibly, builds TF-IDF and
word-vector features, fits and evaluates sentiment classifiers, scores new
text in batch or as a stream, and reports corpus statistics. Every step is a
DataFrame-to-DataFrame function over Spark SQL and Spark ML.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
