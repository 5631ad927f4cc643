"""Jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame.

These compose the operators into the work a data team runs: preparing the
corpus, reporting on it, training and evaluating models, and scoring texts.
"""
