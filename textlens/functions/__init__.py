"""Column expressions shared by the jobs: text cleaning, tokens, metrics."""
