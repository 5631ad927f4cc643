"""Reference SQL (DuckDB dialect) for the corpus, split and sample jobs of ``corpus_jobs``."""

from textlens.plans.text_sql import WS, prepared_ctes

SENTIMENT = "CASE label WHEN 0 THEN 'negative' WHEN 1 THEN 'positive' END"

BUILD_REVIEW_CORPUS_SQL = f"SELECT doc_id, split, text, label, {SENTIMENT} AS sentiment FROM review_splits"

REVIEWS_CSV_ROUNDTRIP_SQL = f"SELECT doc_id, split, nullif(text, '') AS text, label, {SENTIMENT} AS sentiment FROM review_splits"

VALIDATE_REVIEWS_SQL = f"""
SELECT doc_id, split, reason FROM (
  SELECT doc_id, split, CASE WHEN text IS NULL THEN 'null_text'
                             WHEN NOT regexp_matches(text, '[^{WS}]') THEN 'blank_text'
                             WHEN label IS NULL THEN 'null_label'
                             WHEN label NOT IN (0, 1) THEN 'bad_label' END AS reason
  FROM review_splits) WHERE reason IS NOT NULL"""

# Ranked labelled rows and their subset: quotas by largest remainder on exact integers.
SPLIT_CTES = """
l AS (SELECT doc_id, label, text FROM review_splits WHERE label IN (0, 1)),
n AS (SELECT label, count(*) AS n_c FROM l GROUP BY label),
tot AS (SELECT sum(n_c) AS n, CAST(ceil(sum(n_c) / 5) AS BIGINT) AS t FROM n),
q0 AS (SELECT label, (t * n_c) // n AS base, (t * n_c) % n AS rem, t FROM n, tot),
q AS (SELECT label, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, label) <= max(t) OVER () - sum(base) OVER ()
                               THEN 1 ELSE 0 END AS quota FROM q0),
r AS (SELECT doc_id, label, text, row_number() OVER (PARTITION BY label ORDER BY md5('42:' || doc_id), doc_id) AS k FROM l),
split AS (SELECT r.doc_id, r.label, r.text, r.k, q.quota, CASE WHEN r.k <= q.quota THEN 'test' ELSE 'train' END AS subset
          FROM r JOIN q USING (label))"""

STRATIFIED_SPLIT_SQL = f"WITH {SPLIT_CTES}\nSELECT doc_id, label, subset FROM split"

CALIBRATION_FOLDS_SQL = f"""WITH {SPLIT_CTES}
SELECT doc_id, label, CAST((k - quota - 1) % 3 AS INTEGER) AS fold FROM split WHERE subset = 'train'"""

EXPORT_REVIEW_SAMPLE_SQL = f"""WITH RECURSIVE
picked AS (SELECT doc_id, split, text, label FROM review_splits ORDER BY md5('42:' || doc_id), doc_id LIMIT 500),
{prepared_ctes('picked', 'doc_id', ', text, label')}
SELECT doc_id, text, label, {SENTIMENT} AS sentiment, clean_text FROM prepared"""

DUPLICATE_TEXTS_ACROSS_SPLITS_SQL = f"""WITH {SPLIT_CTES}
SELECT md5(text) AS text_md5, count(*) FILTER (WHERE subset = 'train') AS train_rows,
       count(*) FILTER (WHERE subset = 'test') AS test_rows, CAST(count(DISTINCT label) AS INTEGER) AS labels
FROM split WHERE text IS NOT NULL AND regexp_matches(text, '[^{WS}]')
GROUP BY text HAVING count(*) FILTER (WHERE subset = 'train') > 0 AND count(*) FILTER (WHERE subset = 'test') > 0"""
