"""Noun lemmas for tokens, from a lexicon and a table of irregular forms.

The rule is dictionary-driven morphology: a token's candidates are the token
itself plus every suffix rewrite that applies; the candidates found in the
lexicon are kept. When none is kept the rewritten forms are rewritten again,
round after round. The lemma is the shortest kept candidate of the first round
that keeps any, the earliest on ties, else the token. An irregular form listed
in the exceptions table has the token and its listed lemmas as its only
candidates.

Dictionaries are small and corpora are not, so the rule is worked out for the
words that the dictionaries can produce, once, and texts only look lemmas up
where they lie: no token leaves its row.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlens.storage import collect_bounded

# Noun suffix rewrites, in the order they are tried: (ending, replacement).
NOUN_SUFFIX_RULES = [
    ("s", ""), ("ses", "s"), ("ves", "f"), ("xes", "x"), ("zes", "z"),
    ("ches", "ch"), ("shes", "sh"), ("men", "man"), ("ies", "y"),
]

# Entries that a dictionary may have to travel with the plan; a full English one has about a tenth.
DICTIONARY_LIMIT = 5_000_000
# Endings that take more than two rounds of rewrites.
LONG_TAIL = re.compile("s(e?s){2}$")


def _rewrites_sql(form: str) -> str:
    cases = ", ".join(
        f"CASE WHEN endswith({form}, '{old}') THEN "
        f"concat(substr({form}, 1, length({form}) - {len(old)}), '{new}') END"
        for old, new in NOUN_SUFFIX_RULES)
    return f"filter(array({cases}), x -> x IS NOT NULL)"


# Every rule but men->man removes exactly one 's', and men->man ends a chain,
# so a token with k letters 's' has at most k + 1 rounds of rewrites.
_CANDIDATES_SQL = f"""
aggregate(
  sequence(1, length(token) - length(replace(token, 's', '')) + 1),
  named_struct('forms', array(token),
               'cands', array(named_struct('round', 1, 'pos', 0, 'form', token))),
  (acc, i) -> transform(
      array(flatten(transform(acc.forms, f -> {_rewrites_sql('f')}))),
      nf -> named_struct(
          'forms', nf,
          'cands', concat(acc.cands,
                          transform(nf, (x, j) -> named_struct('round', i, 'pos', j + 1, 'form', x))))
  )[0],
  acc -> acc.cands)
"""


def lemma_candidates(tokens: DataFrame, exceptions: DataFrame) -> DataFrame:
    """One row per (token, candidate): round, position in the round, form."""
    exc = (exceptions.groupBy("form")
           .agg(F.array_sort(F.collect_set("lemma")).alias("exception_lemmas"))
           .withColumnRenamed("form", "token"))
    with_exc = tokens.join(F.broadcast(exc), "token", "left")
    cands = F.when(
        F.col("exception_lemmas").isNotNull(),
        F.concat(F.array(F.struct(F.lit(1).alias("round"), F.lit(0).alias("pos"), F.col("token").alias("form"))),
                 F.transform("exception_lemmas",
                             lambda x, j: F.struct(F.lit(1).alias("round"), (j + 1).alias("pos"), x.alias("form")))),
    ).otherwise(F.expr(_CANDIDATES_SQL))
    return (with_exc.select("token", F.explode(cands).alias("c"))
            .select("token", "c.round", "c.pos", "c.form"))


def lemmatize_tokens(tokens: DataFrame, lexicon: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Map each distinct ``token`` to its noun lemma: columns token, lemma."""
    distinct = tokens.select("token").where(F.col("token").isNotNull()).distinct()
    lex = lexicon.select(F.col("lemma").alias("form")).distinct().withColumn("in_lexicon", F.lit(True))
    cands = lemma_candidates(distinct, exceptions).join(F.broadcast(lex), "form", "left")
    kept = F.col("in_lexicon").isNotNull()
    order = F.when(kept, F.struct("round", F.length("form").alias("len"), "pos"))
    return (cands.groupBy("token")
            .agg(F.min_by(F.when(kept, F.col("form")), order).alias("lemma"))
            .select("token", F.coalesce("lemma", "token").alias("lemma")))


class Lemmatizer:
    """The lemma of any token as a column expression, from dictionaries small enough to travel with the plan.

    A token that some rewrite turns into a lexicon entry is a lemma with one of
    a few endings, and after that only further ``s`` or ``es``. So all tokens
    that reach the lexicon in one or two rounds can be listed from the lexicon
    itself, whatever the corpus holds; their lemmas are looked up. Longer tails
    are shortened step by step until a listed token is left. The list is cut
    into many small maps by checksum, because a lookup goes through a whole map.
    """

    def __init__(self, lexicon: DataFrame, exceptions: DataFrame):
        forms = exceptions.select(F.col("form").alias("token")).where(F.col("token").isNotNull())
        none = exceptions.limit(0)
        lemma = F.col("lemma")
        one = lexicon.where(lemma.isNotNull()).select(F.explode(F.array_compact(F.array(
            F.concat(lemma, F.lit("s")),
            *[F.when(lemma.endswith(new), F.concat(F.expr(f"substr(lemma, 1, length(lemma) - {len(new)})"), F.lit(old)))
              for old, new in NOUN_SUFFIX_RULES if new]))).alias("token"))
        tails = F.when(F.col("token").endswith("s"), F.array(F.lit(""), F.lit("s"), F.lit("es"))).otherwise(
            F.array(F.lit(""), F.lit("s"), F.lit("ss"), F.lit("ses")))  # men has yet to get its first s
        two = one.select(F.explode(F.transform(tails, lambda t: F.concat("token", t))).alias("token"))
        longest = lexicon.agg(F.max(F.length("lemma") - F.length(F.rtrim("lemma", F.lit("s"))))).first()[0]
        self.longest_tail = longest or 0  # letters s at the end of a lexicon entry
        irregular = lemmatize_tokens(forms, lexicon, exceptions)
        regular = lemmatize_tokens(two, lexicon, none).where("token != lemma")
        self.irregular = _small_maps(irregular, "exception forms")
        self.regular = _small_maps(regular, "lemma endings")
        self.spark = lexicon.sparkSession

    def look_up(self) -> Callable[[str], str]:
        """The same lemmas as a function of one word, for tasks that meet each distinct word once."""
        tables = self.spark.sparkContext.broadcast([{t: w for m in maps for t, w in m.items()} for maps in (self.irregular, self.regular)])
        longest_tail = self.longest_tail

        def lemma(token: str) -> str:
            irregular, regular = tables.value
            found = irregular.get(token, regular.get(token))
            if found is not None or not LONG_TAIL.search(token):
                return token if found is None else found
            plain = token.rstrip("s")
            at = plain + "s" * min(len(token) - len(plain), 3 + longest_tail)
            while found is None and at.endswith("s"):
                at = at[:-2] if at.endswith("ses") else at[:-1]
                found = regular.get(at)
            return token if found is None else found

        return lemma

    def lemma(self, token: Column) -> Column:
        """The lemma of ``token``; null for null."""
        known = F.when(token.endswith("s") | token.endswith("men"), F.coalesce(
            _look_up(self.regular, token), F.when(token.rlike(LONG_TAIL.pattern), self._shortened(token))))
        return F.coalesce(_look_up(self.irregular, token), known, token)

    def _shortened(self, token: Column) -> Column:
        """The lemma of a token with a long tail of ``s`` and ``es``, or null."""
        plain = F.rtrim(token, F.lit("s"))  # no lexicon entry ends in a longer row of s than this keeps
        start = F.concat(plain, F.repeat(F.lit("s"), F.least(F.length(token) - F.length(plain), F.lit(3 + self.longest_tail))))

        def step(state: Column, _: Column) -> Column:
            at = state["at"]
            shorter = F.left(at, F.length(at) - F.when(at.endswith("ses"), 2).otherwise(1))
            done = state["lemma"].isNotNull() | ~at.endswith("s")
            return F.when(done, state).otherwise(F.struct(shorter.alias("at"), _look_up(self.regular, shorter).alias("lemma")))

        steps = F.length(start) - F.length(F.rtrim(start, F.lit("es")))
        return F.aggregate(F.sequence(F.lit(1), steps), F.struct(start.alias("at"), F.lit(None).cast("string").alias("lemma")), step, lambda s: s["lemma"])


def _small_maps(lemmas: DataFrame, what: str) -> list[dict[str, str]]:
    """The (token, lemma) rows dealt to maps of a few entries each by the token's checksum."""
    rows = collect_bounded(lemmas.select("token", "lemma"), DICTIONARY_LIMIT, what)
    maps: list[dict[str, str]] = [{} for _ in range(len(rows) // 4 + 1)]
    for r in rows:
        maps[zlib.crc32(r["token"].encode()) % len(maps)][r["token"]] = r["lemma"]
    return maps


def _look_up(maps: list[dict[str, str]], token: Column) -> Column:
    """The token's entry or null; the maps are read from JSON once, when the plan is optimised."""
    table = F.from_json(F.lit(json.dumps(maps)), "array<map<string,string>>")
    return F.get(table, (F.crc32(token) % len(maps)).cast("int"))[token]
