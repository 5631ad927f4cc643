"""Toxicity from a learned lexicon, matched with spelling errors and judged in context.

The lexicon is a trie of terms and stems that mark toxic documents in labelled
data. Levenshtein automata run over the whole trie at once, so a misspelled
term is found in one walk along the word. Words around a hit tell whether it is
quoted or aimed at someone. How far each kind of hit can be trusted is learned
from the same labelled rows.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlens.llm.tables import stored
from textlens.llm.wordgrid import WORD_BYTES, Texts, Words, mix, ngram_hashes, slices

STEM_LENGTHS = range(4, 9)
MIN_EDIT_LENGTH = 5
MIN_STEM_EDIT_LENGTH = 7
WINDOW = 4
CONTEXTS = ("plain", "aimed", "reported", "quoted")
# what a hit in each context counts for before any labelled hit is seen
CONTEXT_PRIOR = {"plain": 1.0, "aimed": 1.0, "reported": 0.6, "quoted": 0.4}
REPORTING = frozenset(b"said says called calls quote quoted quotes word term means wrote insult slur".split())
AIMING = frozenset(b"you your youre u ur yourself".split())
QUOTES = (b'"', "“".encode(), "”".encode(), "«".encode(), "»".encode(), "„".encode())


def _edits(term: bytes, stem: bool) -> int:
    """Edits allowed in a term; a short stem with an edit would match half the dictionary."""
    return int(len(term.decode("utf-8", "ignore")) >= (MIN_STEM_EDIT_LENGTH if stem else MIN_EDIT_LENGTH))


class FuzzyLexicon:
    """Terms in a trie, matched within one edit by an automaton whose states are built when first reached.

    A state is the set of (trie node, edits so far) that the letters read can
    lead to. A stem matches every word that begins with it. Short terms match exactly only.
    """

    def __init__(self, terms: list[tuple[bytes, bool]]):
        self.terms = terms
        self.children: list[dict[int, int]] = [{}]
        self.ends: list[dict[bool, int]] = [{}]
        self.edits = [0]
        for number, (term, stem) in enumerate(terms):
            node, most = 0, _edits(term, stem)
            self.edits[0] = max(self.edits[0], most)
            for c in term:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.ends.append({})
                    self.edits.append(0)
                node = self.children[node][c]
                self.edits[node] = max(self.edits[node], most)
            self.ends[node][stem] = number
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.moves: list[dict[int, int]] = []
        self.open: list[tuple[int, int] | None] = []
        self.closed: list[tuple[int, int] | None] = []
        self._state({(0, 0)})

    def _state(self, items: set[tuple[int, int]]) -> int:
        stack = list(items)
        while stack:  # a letter of the term may be missing from the word
            node, used = stack.pop()
            for child in self.children[node].values():
                if used < self.edits[child] and (child, used + 1) not in items:
                    items.add((child, used + 1))
                    stack.append((child, used + 1))
        least: dict[int, int] = {}
        for node, used in items:
            least[node] = min(used, least.get(node, used))
        key = frozenset(least.items())
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            self.moves.append({})
            for stem, out in ((True, self.open), (False, self.closed)):
                hits = [(used, self.ends[node][stem]) for node, used in key if stem in self.ends[node]
                        and used <= _edits(*self.terms[self.ends[node][stem]])]
                out.append(min(hits, default=None))
        return self.numbers[key]

    def _move(self, state: int, c: int) -> int:
        items = set()
        for node, used in self.states[state]:
            if c in self.children[node]:
                items.add((self.children[node][c], used))
            if used < self.edits[node]:
                items.add((node, used + 1))  # a letter too many
                items.update((child, used + 1) for child in self.children[node].values())  # another letter
        out = self._state(items) if items else -1
        self.moves[state][c] = out
        return out

    def match(self, word: bytes) -> tuple[int, int] | None:
        """(edits, term number) of the closest term, or None."""
        state, best = 0, None
        moves, open_ = self.moves, self.open
        for c in word:
            nxt = moves[state].get(c)
            state = self._move(state, c) if nxt is None else nxt
            if state < 0:
                return best
            hit = open_[state]
            if hit is not None and (best is None or hit < best):
                best = hit
                if not hit[0]:
                    return best
        hit = self.closed[state]
        return hit if hit is not None and (best is None or hit < best) else best


@dataclass
class ToxicityModel:
    terms: list[tuple[bytes, bool]]
    trust: dict[tuple[int, int], float] = field(default_factory=dict)  # (term, edits) -> chance that its document is toxic
    harmless: frozenset[bytes] = frozenset()  # close to a term, but ordinary words of clean documents
    context: dict[str, float] = field(default_factory=lambda: dict(CONTEXT_PRIOR))


def _context(words: Words, i: int) -> str:
    """How the hit word ``i`` is used, from the ``WINDOW`` words on both sides and the signs between them."""
    low = max(words.first[words.row[i]], i - WINDOW)
    high = min(words.first[words.row[i] + 1], i + WINDOW + 1)
    data = words.texts.data
    left = data[words.start[low]:words.start[i]].tobytes()
    right = data[words.end[i]:min(words.end[high - 1] + 3, words.texts.offsets[words.row[i] + 1])].tobytes()
    if any(q in left for q in QUOTES) and any(q in right for q in QUOTES):
        return "quoted"
    near = {words.text(j).lower() for j in range(low, high)}
    return "reported" if near & REPORTING else "aimed" if near & AIMING else "plain"


def _hits(words: Words, lexicon: FuzzyLexicon, harmless: frozenset[bytes]) -> list[tuple[int, int, int, int, bytes]]:
    """(row, word index, edits, term, word) of every matching word; each distinct word is matched once."""
    _, where, back = np.unique(words.hash, return_index=True, return_inverse=True)
    found = {}
    data, start, end = words.texts.data, words.start[where].tolist(), words.end[where].tolist()
    raw = data.tobytes().lower()  # A-Z only
    match = lexicon.match
    for k, (a, b) in enumerate(zip(start, end)):
        hit = match(raw[a:b])
        if hit is not None and not (hit[0] and raw[a:b] in harmless):
            found[k] = (*hit, raw[a:b])
    if not found:
        return []
    is_hit = np.zeros(len(where), bool)
    is_hit[list(found)] = True
    return [(int(words.row[i]), int(i), *found[back[i]]) for i in np.flatnonzero(is_hit[back])]


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                   per_class: int = 4000, least: int = 3, most_terms: int = 2000) -> ToxicityModel:
    """Lexicon and trust from about ``per_class`` labelled documents of each class, chosen by a hash of the key.

    A term or stem enters the lexicon when at least ``least`` toxic documents
    hold it, it is 20 times as frequent there as in clean ones, and chance would
    not bring this about for any of the terms looked at. How many documents that
    takes does not depend on their languages' shares.
    Near copies in the sample count once, and trust is learned from the half
    that the lexicon has not seen.
    Null labels and texts are left out; without toxic or clean rows the
    lexicon is empty.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_toxic"))
    sizes = {r._toxic: r["count"] for r in known.groupBy("_toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel([])
    share = F.when(F.col("_toxic") == 1, per_class / sizes[1]).otherwise(per_class / sizes[0])
    chosen = known.where(F.pmod(F.xxhash64("_key"), F.lit(1_000_003)) / 1_000_003.0 < share)
    near = (docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).where("text is not null").join(F.broadcast(chosen), "_key")
            .select("text", "_toxic", (F.xxhash64("_key", F.lit(1)) % 2 == 0).alias("_lexical"))
            .mapInArrow(_fingerprints, "text string, _toxic int, _lexical boolean, a long, b long"))
    sample = stored(near.dropDuplicates(["a"]).dropDuplicates(["b"]).drop("a", "b"), "toxicity-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        total = [0, 0]
        for batch in batches:
            for part in slices(batch):
                words = Words(Texts(part.column("text")), WORD_BYTES)
                for row, toxic in enumerate(part.column("_toxic").to_pylist()):
                    own = {words.text(i).lower() for i in range(words.first[row], words.first[row + 1])}
                    seen[toxic].update({(w, False) for w in own if len(w) >= 3} | {(w[:n], True) for w in own for n in STEM_LENGTHS if len(w) > n})
                    total[toxic] += 1
        keys = list({*seen[0], *seen[1]})
        yield pa.RecordBatch.from_arrays([
            pa.array([t for t, _ in keys] + [b""], pa.binary()), pa.array([s for _, s in keys] + [None], pa.bool_()),
            pa.array([seen[1][t] for t in keys] + [total[1]], pa.int64()), pa.array([seen[0][t] for t in keys] + [total[0]], pa.int64())],
            ["term", "stem", "toxic", "clean"])

    counts = stored(sample.where("_lexical").select("text", "_toxic").mapInArrow(count, "term binary, stem boolean, toxic long, clean long")
              .groupBy("term", "stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "toxicity-terms")
    tried = counts.where((F.col("stem").isNotNull()) & (F.col("toxic") >= least)).count()
    total = F.broadcast(counts.where("stem is null").select(F.col("toxic").alias("all_toxic"), F.col("clean").alias("all_clean")))
    held, base = F.col("toxic") + F.col("clean"), F.col("all_toxic") / (F.col("all_toxic") + F.col("all_clean"))
    # Chernoff's bound: minus the logarithm of the chance that so many of the documents with a term are toxic
    surprise = (F.col("toxic") * F.log(F.col("toxic") / held / base)
                + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / held / (1 - base))).otherwise(0))
    telling = (counts.where("stem is not null").crossJoin(total)  # one row
               .where((F.col("toxic") >= least) & (surprise >= math.log(max(tried, 1)))
                      & (F.col("toxic") / F.col("all_toxic") >= 20 * (F.col("clean") + 0.5) / (F.col("all_clean") + 1)))
               .orderBy(F.desc(F.col("toxic") - 10 * F.col("clean")), F.desc(F.length("term")), "stem", "term").limit(most_terms).collect())
    terms: list[tuple[bytes, bool]] = []
    for r in telling:  # most telling first: a longer or shorter form of a term already taken adds nothing
        word = bytes(r.term)
        if not any(word.startswith(t) or t.startswith(word) for t, _ in terms):
            terms.append((word, r.stem))
    model = ToxicityModel(terms)
    return _learn_trust(sample.where("not _lexical").select("text", "_toxic"), model)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two minimum hashes over each text's five-word runs: near copies mostly share one of them."""
    for batch in batches:
        for part in slices(batch):
            grams, row = ngram_hashes(Words(Texts(part.column("text")), WORD_BYTES), 5)
            out = [np.zeros(part.num_rows, np.uint64) for _ in range(2)]
            first = np.flatnonzero(np.diff(row, prepend=-1))
            for k, values in enumerate((grams, mix(grams + np.uint64(1)))):
                if len(row):
                    out[k][row[first]] = np.minimum.reduceat(values, first)
            yield pa.RecordBatch.from_arrays([*part.columns, *[pa.array(x.view(np.int64)) for x in out]], [*part.schema.names, "a", "b"])


def _learn_trust(sample: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """How often documents with each kind of hit are toxic, counted over the labelled sample."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, rows = FuzzyLexicon(model.terms), []
        for batch in batches:
            for part in slices(batch):
                words = Words(Texts(part.column("text")), WORD_BYTES)
                toxic = part.column("_toxic").to_pylist()
                per_row = defaultdict(set)
                for row, i, edits, term, word in _hits(words, lexicon, frozenset()):
                    per_row[row].add((term, edits, word if edits else b"", _context(words, i)))
                rows += [(*hit, toxic[row]) for row, hits in per_row.items() for hit in hits]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(
            (pa.int32(), pa.int32(), pa.binary(), pa.string(), pa.int32()))], ["term", "edits", "word", "context", "toxic"])

    hits = (sample.mapInArrow(count, "term int, edits int, word binary, context string, toxic int")
            .groupBy("term", "edits", "word", "context").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).collect())
    clean_words, by_kind, by_context = Counter(), defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
    for r in hits:
        if r.edits:
            clean_words[bytes(r.word)] += r.n - r.toxic
        if not r.edits:
            by_context[r.context][0] += r.toxic
            by_context[r.context][1] += r.n
    harmless = frozenset(w for w, n in clean_words.items() if n)
    for r in hits:
        if r.edits and bytes(r.word) in harmless:
            # a word seen once among clean documents stands for others like it that were not seen
            by_kind[r.term, r.edits][1] += int(clean_words[bytes(r.word)] == 1 and r.n > r.toxic)
        else:
            by_kind[r.term, r.edits][0] += r.toxic
            by_kind[r.term, r.edits][1] += r.n
    trust = {}
    for term in range(len(model.terms)):
        for edits in (0, 1):
            toxic, n = by_kind[term, edits]
            trust[term, edits] = trust[term, 0] * (toxic + 1.7) / (n + 2) if edits else (toxic + 0.5) / (n + 1)
    context = {c: min(1.0, (by_context[c][0] + 10 * CONTEXT_PRIOR[c]) / (by_context[c][1] + 10)) for c in CONTEXTS}
    return ToxicityModel(model.terms, trust, harmless, context)


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, ``score`` from 0 to 1 and ``hits`` (word, term, edits, context).

    Each distinct term found raises the score by its trust, in its most telling
    use. Null, empty and clean texts get the base score 0.01. Rows are
    independent; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[key].dataType.simpleString()
    hit_type = pa.list_(pa.struct([("word", pa.string()), ("term", pa.string()), ("edits", pa.int32()), ("context", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        lexicon = FuzzyLexicon(m.terms)
        for batch in batches:
            for part in slices(batch, "_text"):
                words = Words(Texts(part.column("_text")), WORD_BYTES)
                found = [{} for _ in range(part.num_rows)]
                for row, i, edits, term, word in _hits(words, lexicon, m.harmless) if m.terms else ():
                    use = _context(words, i)
                    weight = m.trust[term, edits] * m.context[use]
                    if weight > found[row].get(term, (0,))[0]:
                        found[row][term] = (weight, word, edits, use)
                scores = [1 - 0.99 * math.prod(1 - min(h[0], 0.9999) for h in own.values()) for own in found]
                hits = [[{"word": w.decode("utf-8", "replace"), "term": m.terms[t][0].decode("utf-8", "replace"), "edits": e, "context": u}
                         for t, (_, w, e, u) in sorted(own.items())] for own in found]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores, pa.float64()), pa.array(hits, hit_type)], ["key", "score", "hits"])

    return (docs.select(F.col(key).alias("key"), F.col(text).alias("_text"))
            .mapInArrow(run, f"key {kind}, score double, hits array<struct<word:string,term:string,edits:int,context:string>>")
            .withColumnRenamed("key", key))
