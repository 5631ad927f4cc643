"""Reference SQL (DuckDB dialect) for inbox scoring, its reports and the streams that must equal it."""

from textlens.plans.corpus_sql import SPLIT_CTES
from textlens.plans.evaluation_sql import counts_cte, scores_select
from textlens.plans.model_sql import terms_ctes
from textlens.plans.text_sql import WS, prepared_ctes


def scored_ctes(model: str) -> str:
    return f"""
req AS (SELECT DISTINCT ON (request_id) * FROM review_inbox ORDER BY request_id),
valid AS (SELECT * FROM req WHERE text IS NOT NULL AND regexp_matches(text, '[^{WS}]')),
{prepared_ctes('valid', 'request_id', ', client_id, submitted_at')},
model AS (SELECT term_id, term, idf, coef, intercept FROM model_weights WHERE model = '{model}'),
{terms_ctes('prepared', 'request_id', '')},
raw AS (SELECT c.request_id, m.term, m.coef, (1 + ln(c.tf)) * m.idf AS raw FROM counts c JOIN model m USING (term)),
w AS (SELECT request_id, term, coef, raw / sqrt(sum(raw * raw) OVER (PARTITION BY request_id)) AS weight FROM raw),
dots AS (SELECT request_id, sum(weight * coef) AS dot FROM w GROUP BY request_id),
scored AS (SELECT p.request_id, p.client_id, p.submitted_at, p.clean_text, p.tokens,
                  (SELECT max(intercept) FROM model) + coalesce(d.dot, 0) AS margin
           FROM prepared p LEFT JOIN dots d USING (request_id)),
explained AS (SELECT request_id, rank, term, coef AS impact, abs(coef) AS abs_impact FROM (
                SELECT request_id, term, coef,
                       CAST(row_number() OVER (PARTITION BY request_id ORDER BY abs(coef) DESC, term) AS INTEGER) AS rank
                FROM w) WHERE rank <= 10)"""


def _scored_select(probability: bool) -> str:
    prob = "1 / (1 + exp(-margin))" if probability else "CAST(NULL AS DOUBLE)"
    return f"""SELECT request_id, client_id, submitted_at, clean_text, margin, CAST(margin > 0 AS INTEGER) AS prediction,
       CASE WHEN margin > 0 THEN 'positive' ELSE 'negative' END AS sentiment, {prob} AS probability,
       1 / (1 + exp(-abs(margin))) AS confidence FROM scored"""


LR = "tfidf_logistic_regression"

LOAD_SCORING_MODEL_SQL = f"SELECT term_id, term, idf, coef, intercept FROM model_weights WHERE model = '{LR}'"

SCORE_INBOX_BATCH_SQL = f"WITH RECURSIVE {scored_ctes(LR)}\n{_scored_select(True)}"

SCORE_INBOX_MARGIN_MODEL_SQL = f"WITH RECURSIVE {scored_ctes('tfidf_svm')}\n{_scored_select(False)}"

EXPLAIN_INBOX_PREDICTIONS_SQL = f"WITH RECURSIVE {scored_ctes(LR)}\nSELECT * FROM explained"

INBOX_TOKEN_PREVIEW_SQL = f"""WITH RECURSIVE {scored_ctes(LR)}
SELECT request_id, array_to_string(tokens[1:20], ', ') || CASE WHEN len(tokens) > 20 THEN '...' ELSE '' END AS preview
FROM scored WHERE request_id NOT IN (SELECT request_id FROM explained)"""

INBOX_DAILY_SENTIMENT_SQL = f"""WITH RECURSIVE {scored_ctes(LR)},
s AS ({_scored_select(True)}),
d AS (SELECT CAST(timezone('UTC', submitted_at) AS DATE) AS day, sentiment, count(*) AS requests,
             avg(confidence) AS mean_confidence FROM s GROUP BY ALL)
SELECT day, sentiment, requests, requests / sum(requests) OVER (PARTITION BY day) AS share, mean_confidence FROM d"""

INBOX_TOP_WORDS_BY_SENTIMENT_SQL = f"""WITH RECURSIVE {scored_ctes(LR)},
s AS (SELECT CASE WHEN margin > 0 THEN 'positive' ELSE 'negative' END AS sentiment, tokens FROM scored),
c AS (SELECT sentiment, w AS word, count(*) AS freq FROM (SELECT sentiment, unnest(tokens) AS w FROM s) GROUP BY ALL),
r AS (SELECT sentiment, CAST(row_number() OVER (PARTITION BY sentiment ORDER BY freq DESC, word) AS INTEGER) AS rank,
             word, freq FROM c)
SELECT * FROM r WHERE rank <= 30"""

SAVED_MODEL_EVALUATION_SQL = f"""WITH RECURSIVE {SPLIT_CTES},
test AS (SELECT doc_id, label, text FROM split WHERE subset = 'test'),
{prepared_ctes('test', 'doc_id', ', label')},
{terms_ctes('prepared', 'doc_id', '')},
raw AS (SELECT c.doc_id, m.model, m.coef, (1 + ln(c.tf)) * m.idf AS raw FROM counts c JOIN model_weights m USING (term)),
w AS (SELECT doc_id, model, coef, raw / sqrt(sum(raw * raw) OVER (PARTITION BY doc_id, model)) AS weight FROM raw),
dots AS (SELECT doc_id, model, sum(weight * coef) AS dot FROM w GROUP BY ALL),
b AS (SELECT model, max(intercept) AS b FROM model_weights GROUP BY model),
pred AS (SELECT b.model, p.label, CAST(b.b + coalesce(d.dot, 0) > 0 AS INTEGER) AS prediction
         FROM prepared p CROSS JOIN b LEFT JOIN dots d ON d.doc_id = p.doc_id AND d.model = b.model),
{counts_cte('pred', 'model')}
SELECT s.model, c.tn + c.fp + c.fn + c.tp AS test_rows, accuracy, precision, recall, f1_score
FROM ({scores_select('model')}) s JOIN c USING (model)"""

INGEST_INBOX_STREAM_SQL = "SELECT DISTINCT request_id, client_id, submitted_at, received_at, text FROM review_inbox"

STREAM_SENTIMENT_COUNTS_SQL = f"""WITH RECURSIVE {scored_ctes(LR)}
SELECT time_bucket(INTERVAL 1 HOUR, submitted_at, TIMESTAMPTZ '2000-01-01 00:00:00+00') AS window_start,
       CASE WHEN margin > 0 THEN 'positive' ELSE 'negative' END AS sentiment, count(*) AS requests
FROM scored GROUP BY ALL"""

STREAM_TOP_WORDS_SQL = f"""WITH RECURSIVE {scored_ctes(LR)},
c AS (SELECT w AS word, count(*) AS freq FROM (SELECT unnest(tokens) AS w FROM prepared) GROUP BY w)
SELECT CAST(row_number() OVER (ORDER BY freq DESC, word) AS INTEGER) AS rank, word, freq
FROM c ORDER BY freq DESC, word LIMIT 50"""

APPEND_REVIEWS_STREAM_SQL = f"""
SELECT doc_id, split, text, label, CASE label WHEN 0 THEN 'negative' WHEN 1 THEN 'positive' END AS sentiment
FROM review_splits WHERE text IS NOT NULL AND regexp_matches(text, '[^{WS}]') AND label IN (0, 1)"""
