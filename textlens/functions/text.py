"""Text normalisation and tokenisation as Spark column expressions.

Cleaning and splitting work on whole Arrow batches of texts, and what becomes
of a word is decided once for each distinct word of a batch. The whitespace
class below is the set of characters Python's ``\\s`` matches on ``str``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's re module defines it for str: tab, LF, VT, FF, CR,
# the information separators U+001C-U+001F, NEL U+0085 and every Unicode
# separator (Zs, Zl, Zp), which includes the no-break space U+00A0.
WHITESPACE = "\\t\\n\\x0B\\f\\r\\x1C-\\x1F\\x{85}\\p{Z}"

TAG_PATTERN = "<[^>]+>"
LINK_PATTERN = f"http[^{WHITESPACE}]+|www\\.[^{WHITESPACE}]+"
NON_LETTER_PATTERN = f"[^a-zA-Z{WHITESPACE}]"
NON_BLANK = f"[^{WHITESPACE}]"
# Whitespace other than a plain space, in text of ASCII letters and whitespace.
WIDE_SPACE = "[^a-zA-Z ]+"

# Whole-word rewrites a Treebank word tokenizer applies to letter-only text.
TOKEN_REWRITES = {
    "cannot": ("can", "not"),
    "gimme": ("gim", "me"),
    "gonna": ("gon", "na"),
    "gotta": ("got", "ta"),
    "lemme": ("lem", "me"),
    "wanna": ("wan", "na"),
}

MIN_TOKEN_LENGTH = 3

# Texts that are worked on at a time.
PART_ROWS = 2_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str, tags: bool = False, links: bool = False) -> Column:
    """Lower-case, then delete tags, links and non-letters, then squeeze whitespace.

    Tags and links leave nothing in their place; a link runs up to the next
    whitespace, even from inside a word. With ``tags`` or ``links`` their letters
    stay in the text.
    """
    drop = [p for p, kept in ((TAG_PATTERN, tags), (LINK_PATTERN, links)) if not kept]

    def run(text: pa.Array) -> pa.Array:
        for pattern in (*drop, f"{NON_LETTER_PATTERN}+"):
            text = pc.replace_substring_regex(text, pattern, "")
        text = pc.replace_substring_regex(text, WIDE_SPACE, " ")
        return pc.utf8_trim(pc.replace_substring_regex(text, " {2,}", " "), " ")

    return F.arrow_udf(_in_parts(run), "string")(F.lower(_col(c)))


def is_blank(c: Column | str) -> Column:
    """True when the text has no character outside whitespace (null stays null)."""
    return ~_col(c).rlike(NON_BLANK)


def has_text(c: Column | str) -> Column:
    """True for a non-null text with at least one non-whitespace character."""
    return _col(c).isNotNull() & _col(c).rlike(NON_BLANK)


def word_count(c: Column | str) -> Column:
    """Number of maximal runs of non-whitespace characters."""
    return F.regexp_count(_col(c), F.lit(f"{NON_BLANK}+"))


def _in_parts(run: Callable[[pa.Array], pa.Array]) -> Callable[[pa.Array], pa.Array]:
    """``run`` on a few rows at a time, so that long batches need no more memory for what lies in between."""
    def parts(rows: pa.Array) -> pa.Array:
        return pa.concat_arrays([run(rows.slice(low, PART_ROWS)) for low in range(0, max(len(rows), 1), PART_ROWS)])
    parts.__annotations__ = {"rows": pa.Array, "return": pa.Array}
    return parts


def replace_words(lists: pa.Array, replaced: Callable[[str], Iterable[str]]) -> pa.Array:
    """The lists with every word replaced by none, one or several, asked for once per distinct word. Null lists become empty."""
    words = lists.flatten().dictionary_encode()
    new = [tuple(replaced(w)) for w in words.dictionary.to_pylist()]
    size = np.array([len(n) for n in new], np.int64)
    first = np.cumsum(size) - size
    place = words.indices.to_numpy()
    count = size[place]
    end = np.cumsum(count)
    taken = np.arange(end[-1] if len(end) else 0) + np.repeat(first[place] - end + count, count)
    row = pc.list_parent_indices(lists).to_numpy()
    offsets = np.concatenate([[0], end])[np.searchsorted(row, np.arange(len(lists) + 1))]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array([t for n in new for t in n], pa.string()).take(pa.array(taken)))


def tokenize(cleaned: Column | str, stop: Iterable[str], min_length: int = MIN_TOKEN_LENGTH,
             final: Callable[[str], str] | None = None) -> Column:
    """Tokens of cleaned text; null or blank text gives an empty list.

    Words are rewritten as the tokenizer does; those of at least ``min_length``
    letters that are not stop words are kept, in the form that ``final`` gives them.
    """
    stop = frozenset(stop)

    def tokens(word: str) -> list[str]:
        kept = [t for t in TOKEN_REWRITES.get(word, (word,)) if len(t) >= min_length and t not in stop]
        return [final(t) for t in kept] if final else kept

    def run(text: pa.Array) -> pa.Array:
        return replace_words(pc.split_pattern(text, " "), tokens)

    return F.arrow_udf(_in_parts(run), "array<string>")(_col(cleaned))


def token_preview(tokens: Column | str, n: int = 20) -> Column:
    """First ``n`` tokens joined by ', ', plus '...' when there are more."""
    t = _col(tokens)
    return F.concat(F.array_join(F.slice(t, 1, n), ", "),
                    F.when(F.size(t) > n, F.lit("...")).otherwise(F.lit("")))


def elements(df, array_col: Column | str, alias: str, *keep: str):
    """One row per element of ``array_col`` with the ``keep`` columns; empty arrays give no row.

    Written as an outer explode plus a null filter: a plain explode makes the
    optimizer infer a non-empty filter on the array and push it below the
    preceding shuffle, which evaluates the whole array expression twice.
    """
    return df.select(*keep, F.explode_outer(_col(array_col)).alias(alias)).where(F.col(alias).isNotNull())
