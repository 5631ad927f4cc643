"""Reference SQL (DuckDB dialect) for the TF-IDF and naive Bayes jobs of ``model_jobs``.

Only the jobs whose result is fixed by the data have SQL here; fitted
logistic regression, SVM, forest and word vectors are tested by properties.
"""

from textlens.plans.corpus_sql import SPLIT_CTES
from textlens.plans.evaluation_sql import counts_cte, scores_select
from textlens.plans.text_sql import PREPARED_REVIEWS_CTES, WS, prepared_ctes


def terms_ctes(source: str, key: str, cols: str) -> str:
    """``counts(key, <cols>, term, tf)``: unigrams of 2+ letters and adjacent pairs of them."""
    return f"""
kept_terms AS (SELECT {key}{cols}, list_filter(tokens, lambda t: length(t) >= 2) AS k FROM {source}),
term_lists AS (SELECT {key}{cols}, k || CASE WHEN len(k) > 1
                  THEN list_transform(generate_series(1, len(k) - 1), lambda i: k[i] || ' ' || k[i + 1]) ELSE [] END AS terms
               FROM kept_terms),
counts AS (SELECT {key}{cols}, term, count(*) AS tf
           FROM (SELECT {key}{cols}, unnest(terms) AS term FROM term_lists) GROUP BY ALL)"""


TRAINING_CTES = f"""{SPLIT_CTES},
{prepared_ctes('l', 'doc_id', ', label')},
docs AS (SELECT p.doc_id, p.label, s.subset, p.tokens FROM prepared p JOIN split s USING (doc_id)),
{terms_ctes('docs', 'doc_id', ', label, subset')},
ntrain AS (SELECT count(*) AS n FROM docs WHERE subset = 'train'),
vstats AS (SELECT term, count(*) AS df, sum(tf) AS cf FROM counts WHERE subset = 'train' GROUP BY term),
vkept AS (SELECT v.* FROM vstats v, ntrain WHERE df >= 5 AND df <= 0.95 * n ORDER BY cf DESC, term LIMIT 10000),
vocab AS (SELECT CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id, term, df, cf,
                 ln((1 + n) / (1 + df)) + 1 AS idf FROM vkept, ntrain),
raw AS (SELECT c.doc_id, c.label, c.subset, v.term_id, (1 + ln(c.tf)) * v.idf AS raw FROM counts c JOIN vocab v USING (term)),
tfidf AS (SELECT doc_id, label, subset, term_id, raw / sqrt(sum(raw * raw) OVER (PARTITION BY doc_id)) AS weight FROM raw),
sums AS (SELECT label, term_id, sum(weight) AS s FROM tfidf WHERE subset = 'train' GROUP BY ALL),
grid AS (SELECT v.term_id, v.term, lab.label, coalesce(s.s, 0) AS s
         FROM vocab v CROSS JOIN (VALUES (0), (1)) lab(label) LEFT JOIN sums s ON s.term_id = v.term_id AND s.label = lab.label),
vsize AS (SELECT count(*) AS v FROM vocab),
cls AS (SELECT label, count(*) AS n_c FROM docs WHERE subset = 'train' GROUP BY label),
nb AS (SELECT g.label, g.term_id, g.term, ln((g.s + 0.1) / (sum(g.s) OVER (PARTITION BY g.label) + 0.1 * vsize.v)) AS theta,
              ln(c.n_c / (SELECT sum(n_c) FROM cls)) AS log_prior
       FROM grid g CROSS JOIN vsize JOIN cls c ON c.label = g.label),
nb_linear AS (SELECT v.term_id, v.term, v.idf, p.theta - q.theta AS coef, p.log_prior - q.log_prior AS intercept
              FROM vocab v JOIN nb p ON p.term_id = v.term_id AND p.label = 1 JOIN nb q ON q.term_id = v.term_id AND q.label = 0),
nb_dots AS (SELECT t.doc_id, sum(t.weight * w.coef) AS dot FROM tfidf t JOIN nb_linear w USING (term_id)
            WHERE t.subset = 'test' GROUP BY t.doc_id),
nb_scores AS (SELECT d.doc_id, d.label, (SELECT max(intercept) FROM nb_linear) + coalesce(x.dot, 0) AS log_odds
              FROM docs d LEFT JOIN nb_dots x USING (doc_id) WHERE d.subset = 'test')"""

NGRAM_COUNTS_SQL = f"""WITH RECURSIVE {PREPARED_REVIEWS_CTES},
{terms_ctes('prepared', 'doc_id', '')}
SELECT doc_id, term, tf FROM counts"""

BUILD_VOCABULARY_SQL = f"WITH RECURSIVE {TRAINING_CTES}\nSELECT term_id, term, df, cf, idf FROM vocab"

TFIDF_VECTORS_SQL = f"WITH RECURSIVE {TRAINING_CTES}\nSELECT doc_id, term_id, weight FROM tfidf"

NAIVE_BAYES_WEIGHTS_SQL = f"WITH RECURSIVE {TRAINING_CTES}\nSELECT label, term_id, term, theta, log_prior FROM nb"

NAIVE_BAYES_LINEAR_WEIGHTS_SQL = f"WITH RECURSIVE {TRAINING_CTES}\nSELECT term_id, term, idf, coef, intercept FROM nb_linear"

NAIVE_BAYES_SCORES_SQL = f"""WITH RECURSIVE {TRAINING_CTES}
SELECT doc_id, label, CAST(log_odds > 0 AS INTEGER) AS prediction, 1 / (1 + exp(-log_odds)) AS probability,
       greatest(1 / (1 + exp(-log_odds)), 1 - 1 / (1 + exp(-log_odds))) AS confidence FROM nb_scores"""

NAIVE_BAYES_HOLDOUT_EVALUATION_SQL = f"""WITH RECURSIVE {TRAINING_CTES},
pred AS (SELECT 1 AS g, label, CAST(log_odds > 0 AS INTEGER) AS prediction FROM nb_scores),
{counts_cte('pred', 'g')}
SELECT (SELECT count(*) FROM docs WHERE subset = 'train') AS train_rows,
       (SELECT count(*) FROM docs WHERE subset = 'test') AS test_rows, accuracy, precision, recall, f1_score
FROM ({scores_select('g')})"""

EXPLAIN_TEST_PREDICTIONS_SQL = f"""WITH RECURSIVE {TRAINING_CTES},
hits AS (SELECT t.doc_id, w.term, w.coef FROM tfidf t JOIN nb_linear w USING (term_id) WHERE t.subset = 'test'),
ranked AS (SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY abs(coef) DESC, term) AS INTEGER) AS rank,
                  term, coef FROM hits)
SELECT doc_id, rank, term, coef AS impact, abs(coef) AS abs_impact FROM ranked WHERE rank <= 10"""

DOCUMENT_VECTORS_SQL = f"""WITH RECURSIVE {PREPARED_REVIEWS_CTES},
dim AS (SELECT max(len(vec)) AS d FROM word_vectors),
hits AS (SELECT e.doc_id, list(CAST(w.vec AS DOUBLE[])) AS vs
         FROM (SELECT doc_id, unnest(tokens) AS token FROM prepared) e JOIN word_vectors w ON w.word = e.token GROUP BY e.doc_id)
SELECT p.doc_id, CASE WHEN h.vs IS NULL THEN list_transform(generate_series(1, dim.d), lambda i: 0.0)
                      ELSE list_transform(generate_series(1, dim.d), lambda i: list_avg(list_transform(h.vs, lambda v: v[i]))) END
       AS features
FROM prepared p CROSS JOIN dim LEFT JOIN hits h USING (doc_id)"""

_LABELLED_REQUESTS = f"""(SELECT DISTINCT request_id, i.text, l.label FROM review_inbox i JOIN inbox_labels l USING (request_id)
                          WHERE l.label IN (0, 1) AND regexp_matches(i.text, '[^{WS}]'))"""

UPDATE_MODEL_STREAM_SQL = f"""WITH RECURSIVE {TRAINING_CTES},
new_docs AS (WITH RECURSIVE {prepared_ctes(_LABELLED_REQUESTS, 'request_id', ', label')} SELECT request_id, label, tokens FROM prepared),
new_counts AS (WITH {terms_ctes('new_docs', 'request_id', ', label')} SELECT * FROM counts),
new_raw AS (SELECT c.request_id, c.label, v.term_id, (1 + ln(c.tf)) * v.idf AS raw FROM new_counts c JOIN vocab v USING (term)),
all_weights AS (SELECT label, term_id, weight FROM tfidf WHERE subset = 'train' UNION ALL
                SELECT label, term_id, raw / sqrt(sum(raw * raw) OVER (PARTITION BY request_id)) FROM new_raw),
all_sums AS (SELECT label, term_id, sum(weight) AS s FROM all_weights GROUP BY ALL),
examples AS (SELECT label, count(*) AS n FROM (SELECT label FROM docs WHERE subset = 'train' UNION ALL SELECT label FROM new_docs) GROUP BY label)
SELECT e.label, v.term_id, v.term,
       ln((coalesce(s.s, 0) + 0.1) / (sum(coalesce(s.s, 0)) OVER (PARTITION BY e.label) + 0.1 * vsize.v)) AS theta,
       ln(e.n / (SELECT sum(n) FROM examples)) AS log_prior, e.n AS examples
FROM vocab v CROSS JOIN examples e CROSS JOIN vsize LEFT JOIN all_sums s ON s.term_id = v.term_id AND s.label = e.label"""
