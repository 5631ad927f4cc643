"""Reference SQL (DuckDB dialect) for the jobs of ``monitor_jobs``."""

from textlens.plans.corpus_sql import SPLIT_CTES
from textlens.plans.evaluation_sql import counts_cte, scores_select
from textlens.plans.inbox_sql import LR, scored_ctes
from textlens.plans.model_sql import terms_ctes
from textlens.plans.text_sql import WS, prepared_ctes

ONLINE_MODEL_ACCURACY_SQL = f"""WITH RECURSIVE
req AS (SELECT DISTINCT i.request_id, i.text, l.label FROM review_inbox i JOIN inbox_labels l USING (request_id)
        WHERE l.label IN (0, 1) AND regexp_matches(i.text, '[^{WS}]')),
{prepared_ctes('req', 'request_id', ', label')},
{terms_ctes('prepared', 'request_id', '')},
raw AS (SELECT c.request_id, m.model, m.coef, (1 + ln(c.tf)) * m.idf AS raw FROM counts c JOIN model_weights m USING (term)),
dots AS (SELECT request_id, model, sum(raw * coef) / sqrt(sum(raw * raw)) AS dot FROM raw GROUP BY ALL),
b AS (SELECT model, max(intercept) AS b FROM model_weights GROUP BY model),
pred AS (SELECT b.model, p.label, CAST(b.b + coalesce(d.dot, 0) > 0 AS INTEGER) AS prediction
         FROM prepared p CROSS JOIN b LEFT JOIN dots d ON d.request_id = p.request_id AND d.model = b.model),
{counts_cte('pred', 'model')}
SELECT b.model, coalesce(c.tn + c.fp + c.fn + c.tp, 0) AS requests, coalesce(accuracy, 0), coalesce(precision, 0),
       coalesce(recall, 0), coalesce(f1_score, 0)
FROM b LEFT JOIN c USING (model) LEFT JOIN ({scores_select('model')}) s USING (model)"""

# The test reviews take the place of the inbox, so that the same steps score them.
_BASELINE = f"""SELECT avg(margin) AS bm, stddev_pop(margin) AS s, avg(CAST(margin > 0 AS INTEGER)) AS p FROM (
WITH RECURSIVE {SPLIT_CTES},
review_inbox AS (SELECT doc_id AS request_id, 0 AS client_id, 0 AS submitted_at, text FROM split WHERE subset = 'test'),
{scored_ctes(LR)}
SELECT margin FROM scored)"""

MODEL_DRIFT_BY_DAY_SQL = f"""WITH base AS ({_BASELINE}),
days AS (SELECT CAST(timezone('UTC', submitted_at) AS DATE) AS day, count(*) AS n, avg(margin) AS m, avg(CAST(margin > 0 AS INTEGER)) AS share
         FROM (WITH RECURSIVE {scored_ctes(LR)} SELECT submitted_at, margin FROM scored) GROUP BY 1),
z AS (SELECT *, CASE WHEN s > 0 THEN (m - bm) / (s / sqrt(n)) END AS mz,
             CASE WHEN p > 0 AND p < 1 THEN (share - p) / sqrt(p * (1 - p) / n) END AS sz FROM days, base)
SELECT day, n AS requests, m AS mean_margin, share AS positive_share, bm AS baseline_margin, p AS baseline_share,
       mz AS margin_z, sz AS share_z, coalesce(abs(mz) > 3, false) OR coalesce(abs(sz) > 3, false) AS drifted FROM z"""

MOVIE_SENTIMENT_DRIVERS_SQL = f"""WITH RECURSIVE
valid AS (SELECT doc_id, movie_id, text FROM review_splits WHERE regexp_matches(text, '[^{WS}]')),
{prepared_ctes('valid', 'doc_id', ', movie_id')},
{terms_ctes('prepared', 'doc_id', '')},
raw AS (SELECT c.doc_id, m.term, m.coef, (1 + ln(c.tf)) * m.idf AS raw FROM counts c JOIN model_weights m USING (term) WHERE m.model = '{LR}'),
part AS (SELECT doc_id, term, coef * raw / sqrt(sum(raw * raw) OVER (PARTITION BY doc_id)) AS c FROM raw),
usual AS (SELECT term, sum(c) / (SELECT count(*) FROM valid) AS usual FROM part GROUP BY term),
size AS (SELECT movie_id, count(*) AS n FROM valid GROUP BY movie_id),
own AS (SELECT movie_id, term, count(*) AS reviews, sum(c) AS total FROM part JOIN valid USING (doc_id) GROUP BY ALL),
lifts AS (SELECT movie_id, term, reviews, total / n - usual AS lift FROM own JOIN size USING (movie_id) JOIN usual USING (term)),
ranked AS (SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY round(abs(lift), 9) DESC, term) AS INTEGER) AS rank,
                  term, reviews, lift FROM lifts)
SELECT * FROM ranked WHERE rank <= 10"""
