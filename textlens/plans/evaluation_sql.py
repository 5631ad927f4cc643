"""Reference SQL (DuckDB dialect) for the evaluation and stored-report jobs of ``evaluation_jobs``."""

MODEL_ORDER_SQL = """CASE model WHEN 'TF-IDF + Naive Bayes' THEN 1 WHEN 'TF-IDF + Logistic Regression' THEN 2
  WHEN 'TF-IDF + SVM' THEN 3 WHEN 'TF-IDF + Random Forest' THEN 4 WHEN 'Word2Vec + Logistic Regression' THEN 5
  WHEN 'Word2Vec + SVM' THEN 6 WHEN 'Word2Vec + Random Forest' THEN 7 END"""


def _r(num: str, den: str) -> str:
    return f"(CASE WHEN ({den}) = 0 THEN 0.0 ELSE ({num}) / ({den}) END)"


def _round(x: str) -> str:
    return f"(floor(({x}) * 10000 + 0.5) / 10000)"


def counts_cte(source: str = "model_predictions", by: str = "run_id, model") -> str:
    """CTEs ``c`` (tn, fp, fn, tp) and ``m`` (per-class precision, recall, F1 and support) per group."""
    return f"""
c AS (SELECT {by}, count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
             count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
             count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp FROM {source} GROUP BY {by}),
m0 AS (SELECT *, tn + fp + fn + tp AS n, tn + fp AS s0, fn + tp AS s1,
              {_r('tn', 'tn + fn')} AS p0, {_r('tp', 'tp + fp')} AS p1,
              {_r('tn', 'tn + fp')} AS r0, {_r('tp', 'tp + fn')} AS r1 FROM c),
m AS (SELECT *, {_r('2 * p0 * r0', 'p0 + r0')} AS f0, {_r('2 * p1 * r1', 'p1 + r1')} AS f1,
             {_r('tn + tp', 'n')} AS acc FROM m0)"""


def weighted(a: str, b: str) -> str:
    return _r(f"{a} * s0 + {b} * s1", "n")


def scores_select(by: str = "run_id, model") -> str:
    return (f"SELECT {by}, {_round('acc')} AS accuracy, {_round(weighted('p0', 'p1'))} AS precision, "
            f"{_round(weighted('r0', 'r1'))} AS recall, {_round(weighted('f0', 'f1'))} AS f1_score FROM m")


CONFUSION_MATRIX_SQL = f"""WITH {counts_cte()}
SELECT run_id, model, 0 AS label, 0 AS prediction, tn AS reviews FROM c UNION ALL
SELECT run_id, model, 0, 1, fp FROM c UNION ALL SELECT run_id, model, 1, 0, fn FROM c UNION ALL
SELECT run_id, model, 1, 1, tp FROM c"""

_BOARD = f"""board AS (SELECT run_id, model, CAST({MODEL_ORDER_SQL} AS INTEGER) AS model_order, accuracy, precision, recall, f1_score
          FROM ({scores_select()}))"""

MODEL_LEADERBOARD_SQL = f"WITH {counts_cte()}, {_BOARD}\nSELECT * FROM board"

_REPORT = f"""report AS (
  SELECT run_id, model, '0' AS row_name, p0 AS precision, r0 AS recall, f0 AS f1_score, CAST(s0 AS DOUBLE) AS support FROM m
  UNION ALL SELECT run_id, model, '1', p1, r1, f1, CAST(s1 AS DOUBLE) FROM m
  UNION ALL SELECT run_id, model, 'accuracy', acc, acc, acc, CAST(n AS DOUBLE) FROM m
  UNION ALL SELECT run_id, model, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS DOUBLE) FROM m
  UNION ALL SELECT run_id, model, 'weighted avg', {weighted('p0', 'p1')}, {weighted('r0', 'r1')}, {weighted('f0', 'f1')},
                   CAST(n AS DOUBLE) FROM m)"""

CLASSIFICATION_REPORT_SQL = f"WITH {counts_cte()}, {_REPORT}\nSELECT * FROM report"

METRICS_LONG_SQL = f"""WITH {counts_cte()}, {_BOARD},
short AS (SELECT run_id, CASE WHEN starts_with(model, 'TF-IDF + ') THEN 'TFIDF: ' || substr(model, 10)
                              WHEN starts_with(model, 'Word2Vec + ') THEN 'W2V: ' || substr(model, 12)
                              ELSE model END AS model_short, accuracy, precision, recall, f1_score FROM board)
SELECT run_id, model_short, 'Accuracy' AS metric, accuracy AS score FROM short UNION ALL
SELECT run_id, model_short, 'Precision', precision FROM short UNION ALL
SELECT run_id, model_short, 'Recall', recall FROM short UNION ALL
SELECT run_id, model_short, 'F1-Score', f1_score FROM short"""

_BEST = """best AS (SELECT run_id, model AS best_model, f1_score, accuracy FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY f1_score DESC, coalesce(model_order, 1073741824), model) AS rn
  FROM board) WHERE rn = 1)"""

BEST_MODEL_REPORT_SQL = f"WITH {counts_cte()}, {_BOARD}, {_BEST}\nSELECT * FROM best"

BEST_MODEL_CLASSIFICATION_REPORT_SQL = f"""WITH {counts_cte()}, {_BOARD}, {_BEST}, {_REPORT}
SELECT r.* FROM report r JOIN best b ON r.run_id = b.run_id AND r.model = b.best_model"""

EVALUATION_REPORT_SQL = f"""WITH {counts_cte()}, {_BOARD}
SELECT b.run_id, b.model, accuracy, precision, recall, f1_score, [[tn, fp], [fn, tp]] AS confusion_matrix
FROM board b JOIN c ON b.run_id = c.run_id AND b.model = c.model"""

MISCLASSIFIED_REVIEWS_SQL = """
SELECT p.run_id, p.model, p.doc_id, p.label, p.prediction, p.probability, r.text
FROM model_predictions p LEFT JOIN review_splits r ON p.doc_id = r.doc_id WHERE p.prediction <> p.label"""

_LATEST = """latest AS (SELECT run_id, arg_max(body, written_at) AS body, max(written_at) AS written_at
                        FROM run_reports WHERE kind = '{kind}' GROUP BY run_id)"""

LOAD_EVALUATION_REPORTS_SQL = f"""WITH {_LATEST.format(kind='evaluation_results')},
ok AS (SELECT run_id, written_at, body, unnest(json_keys(body)) AS model FROM latest WHERE json_valid(body)),
v AS (SELECT run_id, model, written_at, json_extract(body, '$."' || model || '"') AS j FROM ok)
SELECT run_id, model, CAST(j->>'accuracy' AS DOUBLE) AS accuracy, CAST(j->>'precision' AS DOUBLE) AS precision,
       CAST(j->>'recall' AS DOUBLE) AS recall, CAST(j->>'f1_score' AS DOUBLE) AS f1_score,
       CAST(json_extract(j, '$.confusion_matrix[0][0]') AS BIGINT) AS tn,
       CAST(json_extract(j, '$.confusion_matrix[0][1]') AS BIGINT) AS fp,
       CAST(json_extract(j, '$.confusion_matrix[1][0]') AS BIGINT) AS fn,
       CAST(json_extract(j, '$.confusion_matrix[1][1]') AS BIGINT) AS tp, written_at
FROM v"""

LOAD_BEST_MODEL_REPORTS_SQL = f"""WITH {_LATEST.format(kind='best_model_info')}
SELECT run_id, body->>'best_model' AS best_model, CAST(body->>'f1_score' AS DOUBLE) AS f1_score,
       CAST(body->>'accuracy' AS DOUBLE) AS accuracy FROM latest WHERE json_valid(body)"""

LOAD_DATASET_STATS_REPORTS_SQL = f"""WITH {_LATEST.format(kind='dataset_stats')}
SELECT run_id, CAST(body->>'total_reviews' AS BIGINT) AS total_reviews,
       CAST(body->>'positive_reviews' AS BIGINT) AS positive_reviews,
       CAST(body->>'negative_reviews' AS BIGINT) AS negative_reviews,
       CAST(body->>'avg_review_length' AS DOUBLE) AS avg_review_length,
       CAST(body->>'avg_word_count' AS DOUBLE) AS avg_word_count,
       CAST(body->>'avg_clean_word_count' AS DOUBLE) AS avg_clean_word_count FROM latest WHERE json_valid(body)"""

LOAD_TOP_WORDS_REPORTS_SQL = f"""WITH {_LATEST.format(kind='dataset_stats')},
lists AS (SELECT run_id, l AS list, json_extract(body, '$.' || l) AS obj FROM latest,
          (VALUES ('top_positive_words'), ('top_negative_words'), ('top_all_words')) t(l) WHERE json_valid(body)),
keyed AS (SELECT run_id, list, obj, unnest(json_keys(obj)) AS word, unnest(generate_series(1, len(json_keys(obj)))) AS rank
          FROM lists WHERE obj IS NOT NULL)
SELECT run_id, list, CAST(rank AS INTEGER) AS rank, word, CAST(json_extract(obj, '$."' || word || '"') AS BIGINT) AS freq
FROM keyed"""

MOVIE_ERROR_RATES_SQL = """
SELECT p.run_id, p.model, r.movie_id, count(*) AS reviews, count(*) FILTER (WHERE p.label <> p.prediction) AS errors,
       count(*) FILTER (WHERE p.label <> p.prediction) / count(*) AS error_rate
FROM model_predictions p JOIN review_splits r ON p.doc_id = r.doc_id WHERE r.movie_id IS NOT NULL GROUP BY ALL"""

PROBABILITY_QUALITY_SQL = """WITH
ok AS (SELECT run_id, model, label, probability AS p FROM model_predictions WHERE label IN (0, 1) AND probability BETWEEN 0 AND 1),
ranked AS (SELECT *, rank() OVER (PARTITION BY run_id, model ORDER BY p)
                     + (count(*) OVER (PARTITION BY run_id, model, p) - 1) / 2 AS mean_rank FROM ok),
s AS (SELECT run_id, model, count(*) AS n, sum(label) AS ones, sum(mean_rank) FILTER (WHERE label = 1) AS ranks,
             avg((p - label) * (p - label)) AS brier FROM ranked GROUP BY ALL),
g AS (SELECT DISTINCT run_id, model FROM model_predictions)
SELECT g.run_id, g.model, coalesce(n, 0) AS scored,
       CASE WHEN ones > 0 AND ones < n THEN (ranks - ones * (ones + 1) / 2) / (ones * (n - ones)) END AS roc_auc, brier AS brier_score
FROM g LEFT JOIN s ON g.run_id IS NOT DISTINCT FROM s.run_id AND g.model IS NOT DISTINCT FROM s.model"""
