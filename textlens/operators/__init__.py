"""DataFrame-to-DataFrame operators: corpus, text, features, models, scoring, evaluation, statistics."""
