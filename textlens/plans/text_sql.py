"""Reference SQL (DuckDB dialect) for the text-preparation and corpus-statistics jobs.

Each constant states in plain SQL what the matching job in ``text_jobs``
returns, over the tables registered as views under their own names. Tests
run both and compare the rows. The CTE fragments are shared by the SQL of
other job modules.
"""

# Python's whitespace class in RE2 syntax (see textlens.functions.text).
WS = r"\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}"


def clean_expr(col: str) -> str:
    """The cleaning steps as one DuckDB expression over ``col``."""
    return ("trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(" + col + "), "
            "'<[^>]+>', '', 'g'), "
            f"'http[^{WS}]+|www\\.[^{WS}]+', '', 'g'), "
            f"'[^a-zA-Z{WS}]', '', 'g'), "
            f"'[{WS}]+', ' ', 'g'), ' ')")


def tokens_expr(cleaned: str) -> str:
    """Split cleaned text, apply the six whole-word rewrites, drop short and stop words."""
    return (
        "coalesce(list_filter(flatten(list_transform(string_split(" + cleaned + ", ' '), lambda w: CASE w "
        "WHEN 'cannot' THEN ['can', 'not'] WHEN 'gimme' THEN ['gim', 'me'] WHEN 'gonna' THEN ['gon', 'na'] "
        "WHEN 'gotta' THEN ['got', 'ta'] WHEN 'lemme' THEN ['lem', 'me'] WHEN 'wanna' THEN ['wan', 'na'] "
        "ELSE [w] END)), lambda t: length(t) >= 3 AND NOT list_contains(stop.sw, t)), [])")


def prepared_ctes(source: str, key: str, cols: str) -> str:
    """CTEs ending in ``prepared(key, <cols>, tokens, clean_text)`` for rows of ``source``.

    ``cols`` is a comma-led list of extra columns to carry (or '').
    """
    return f"""
stop AS (SELECT coalesce(list(DISTINCT word), []) AS sw FROM stop_words WHERE list = 'tokens' AND word IS NOT NULL),
src AS (SELECT * FROM {source}),
tokenized AS (SELECT {key}{cols}, {tokens_expr(clean_expr('text'))} AS tokens FROM src, stop),
tok AS (SELECT DISTINCT unnest(tokens) AS token FROM tokenized),
rules(old, new, ord) AS (VALUES ('s', '', 1), ('ses', 's', 2), ('ves', 'f', 3), ('xes', 'x', 4), ('zes', 'z', 5),
                                ('ches', 'ch', 6), ('shes', 'sh', 7), ('men', 'man', 8), ('ies', 'y', 9)),
exc AS (SELECT DISTINCT form, lemma FROM lemma_exceptions),
rw(token, rnd, path, form) AS (
  SELECT tok.token, 1, [r.ord], left(tok.token, length(tok.token) - length(r.old)) || r.new
  FROM tok JOIN rules r ON suffix(tok.token, r.old)
  WHERE tok.token NOT IN (SELECT form FROM exc)
  UNION ALL
  SELECT rw.token, rw.rnd + 1, list_append(rw.path, r.ord), left(rw.form, length(rw.form) - length(r.old)) || r.new
  FROM rw JOIN rules r ON suffix(rw.form, r.old)
),
cand AS (
  SELECT token, 1 AS rnd, [0] AS path, token AS form FROM tok
  UNION ALL SELECT token, rnd, path, form FROM rw
  UNION ALL SELECT e.form, 1, [row_number() OVER (PARTITION BY e.form ORDER BY e.lemma)], e.lemma
  FROM exc e JOIN tok ON tok.token = e.form
),
kept AS (SELECT c.* FROM cand c JOIN (SELECT DISTINCT lemma FROM lemma_lexicon) l ON c.form = l.lemma),
first_round AS (SELECT token, min(rnd) AS rnd FROM kept GROUP BY token),
lem AS (SELECT k.token, arg_min(k.form, {{'l': length(k.form), 'p': k.path}}) AS lemma
        FROM kept k JOIN first_round f ON k.token = f.token AND k.rnd = f.rnd GROUP BY k.token),
lemmas AS (SELECT tok.token, coalesce(lem.lemma, tok.token) AS lemma FROM tok LEFT JOIN lem USING (token)),
exploded AS (SELECT {key}, unnest(tokens) AS token, unnest(generate_series(1, len(tokens))) AS pos FROM tokenized),
relisted AS (SELECT e.{key}, list(l.lemma ORDER BY e.pos) AS toks
             FROM exploded e JOIN lemmas l ON e.token = l.token GROUP BY e.{key}),
prepared AS (SELECT t.{key}{cols.replace(', ', ', t.')}, coalesce(r.toks, []) AS tokens,
                    array_to_string(coalesce(r.toks, []), ' ') AS clean_text
             FROM tokenized t LEFT JOIN relisted r ON t.{key} = r.{key})"""


PREPARED_REVIEWS_CTES = prepared_ctes("review_splits", "doc_id", ", split, label")

CLEAN_REVIEW_TEXT_SQL = f"SELECT doc_id, {clean_expr('text')} AS cleaned FROM review_splits"

TOKENIZE_REVIEWS_SQL = f"""
WITH stop AS (SELECT coalesce(list(DISTINCT word), []) AS sw FROM stop_words WHERE list = 'tokens' AND word IS NOT NULL)
SELECT doc_id, {tokens_expr(clean_expr('text'))} AS tokens FROM review_splits, stop"""

LEMMATIZE_TOKENS_SQL = f"WITH RECURSIVE {PREPARED_REVIEWS_CTES}\nSELECT token, lemma FROM lemmas"

PREPROCESS_REVIEWS_SQL = f"""WITH RECURSIVE {PREPARED_REVIEWS_CTES}
SELECT doc_id, split, label, clean_text, tokens FROM prepared"""

_WORD_FREQ = """
counts AS (SELECT label, w AS word, count(*) AS freq FROM (SELECT label, unnest(tokens) AS w FROM prepared) GROUP BY label, w),
ranked AS (SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY freq DESC, word) AS INTEGER) AS rank,
                  word, freq FROM counts)"""

TOP_WORDS_BY_LABEL_SQL = f"""WITH RECURSIVE {PREPARED_REVIEWS_CTES},
{_WORD_FREQ.replace('FROM prepared)', 'FROM prepared WHERE label IN (0, 1))')}
SELECT label, rank, word, freq FROM ranked WHERE rank <= 30"""

TOP_WORDS_SQL = f"""WITH RECURSIVE {PREPARED_REVIEWS_CTES},
counts AS (SELECT w AS word, count(*) AS freq FROM (SELECT unnest(tokens) AS w FROM prepared) GROUP BY w)
SELECT CAST(row_number() OVER (ORDER BY freq DESC, word) AS INTEGER) AS rank, word, freq
FROM counts ORDER BY freq DESC, word LIMIT 50"""

WORD_CLOUD_WEIGHTS_SQL = f"""WITH RECURSIVE {PREPARED_REVIEWS_CTES},
{_WORD_FREQ.replace('FROM prepared)', 'FROM prepared WHERE label IN (0, 1))')}
SELECT label, rank, word, freq, freq / max(freq) OVER (PARTITION BY label) AS weight FROM ranked WHERE rank <= 30"""

CLASS_DISTRIBUTION_SQL = """
WITH c AS (SELECT split, CASE label WHEN 0 THEN 'negative' WHEN 1 THEN 'positive' END AS sentiment, count(*) AS reviews
           FROM review_splits GROUP BY ALL)
SELECT split, sentiment, reviews, reviews / sum(reviews) OVER (PARTITION BY split) AS share FROM c"""

MOVIE_SENTIMENT_SUMMARY_SQL = """
SELECT movie_id, count(*) AS reviews, count(*) FILTER (WHERE label = 1) AS positive,
       count(*) FILTER (WHERE label = 0) AS negative,
       CASE WHEN count(*) FILTER (WHERE label IN (0, 1)) > 0
            THEN count(*) FILTER (WHERE label = 1) / count(*) FILTER (WHERE label IN (0, 1)) END AS positive_share
FROM review_splits WHERE movie_id IS NOT NULL GROUP BY movie_id"""

CORPUS_STATISTICS_SQL = f"""WITH RECURSIVE {PREPARED_REVIEWS_CTES}
SELECT (SELECT count(*) FROM review_splits) AS total_reviews,
       (SELECT count(*) FROM review_splits WHERE label = 1) AS positive_reviews,
       (SELECT count(*) FROM review_splits WHERE label = 0) AS negative_reviews,
       (SELECT avg(length(text)) FROM review_splits) AS avg_review_length,
       (SELECT avg(len(regexp_extract_all(text, '[^{WS}]+'))) FROM review_splits WHERE text IS NOT NULL) AS avg_word_count,
       (SELECT avg(len(tokens)) FROM prepared) AS avg_clean_word_count"""

WORD_CLOUD_TERMS_SQL = None
