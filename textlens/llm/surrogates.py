"""Personal data replaced by surrogates of the same type and format.

A surrogate is derived from a secret and the entity, so one person's address
is the same stand-in everywhere. Letters stay letters of their script and case,
vowels stay vowels, digits stay digits, and separators stay. Given names get
another name of the same gender and script. Surrogates that clash with each
other or with a real entity are derived again. All of it is Spark SQL.

Person names are found after a title or with a known given name. Wherever else
such a name stands in the same text, it gets the same surrogate.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlens.llm.tables import stored

# Kinds in order of precedence; each starts at the edge of a run of its own characters, so a search stays linear.
KINDS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+){1,126}",
    "ip": r"(?<![\d.])(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.(?:25[0-5]|2[0-4]\d|1?\d?\d)){3}(?![\d.]*\d)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\w)|(?<![\w(])\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\w)",
    "card": r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
}
# given names by gender and script
GIVEN = (
    "James John Robert Michael William David Thomas Daniel Peter Paul".split(),
    "Mary Patricia Linda Elizabeth Susan Sarah Karen Emma Julia Laura".split(),
    "Иван Сергей Алексей Дмитрий Андрей Николай".split(),
    "Мария Анна Елена Ольга Наталья Татьяна".split(),
)
NAMES = "|".join(n for names in GIVEN for n in names)
KINDS["given"] = rf"(?<![\w\p{{L}}])(?:{NAMES})(?= \p{{Lu}}\p{{Ll}})"
KINDS["surname"] = rf"(?<=(?<![\w\p{{L}}])(?:(?:Mr|Mrs|Ms|Dr|Mme|Herr|Frau|Sr|Sra)\.?|{NAMES}) )\p{{Lu}}\p{{L}}+"


def _any(*kinds: str) -> str:
    return "|".join(f"(?:{KINDS[k]})" for k in kinds)


# Most places in a text are ruled out by one character before any kind is tried; only an address may follow a letter.
PATTERN = (rf"(?<!\w)(?:{_any('email')}|(?=[\d+(])(?:{_any('ip', 'ssn', 'phone', 'card')})|(?=\p{{Lu}})(?:{_any('iban', 'given', 'surname')}))"
           rf"|(?=\d)(?:{KINDS['ip']})")
# the edges of capitalised words
EDGES = r"(?<![\w\p{L}])(?=\p{Lu})|(?<=\p{L})(?![\w\p{L}])"
DIGIT_KINDS = ("ssn", "phone", "card")
NAME_KINDS = ("surname", "given")
# characters that stand in for each other
ALPHABETS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзклмнпрстфхцчш", "àâéèêëîïôöùûüäáíóú")


def _kind(match: Column) -> Column:
    out = F.lit(None).cast("string")
    for kind, pattern in reversed(KINDS.items()):
        plain = pattern.split("(?<=")[0] if kind != "surname" else r"\p{Lu}\p{L}+"
        plain = plain if kind != "given" else f"(?:{NAMES})"
        out = F.when(match.rlike(rf"^(?:{plain})$"), kind).otherwise(out)
    return out


def _entity(kind: Column, match: Column) -> Column:
    """What the spellings of one entity have in common: its digits, or its lower-case form."""
    return F.when(kind.isin(*DIGIT_KINDS), F.regexp_replace(match, r"\D", "")).otherwise(F.lower(match))


def _given_names(secret: str) -> dict[str, str]:
    """Each name's stand-in: the next one of its list, in an order that the secret decides."""
    pairs = {}
    for names in GIVEN:
        order = sorted(names, key=lambda n: hashlib.sha256(f"{secret}:{n}".encode()).digest())
        pairs |= {a.lower(): b.lower() for a, b in zip(order, order[1:] + order[:1])}
    return pairs


def _with_secret(entities: DataFrame, secret: str) -> DataFrame:
    """The secret and what follows from it as columns: as literals they would stand in query plans and event logs."""
    row = entities.sparkSession.createDataFrame([(secret, _given_names(secret))], "_secret string, _given map<string,string>")
    return entities.crossJoin(F.broadcast(row))


def _surrogate(kind: Column, entity: Column, turn: Column) -> Column:
    """Stand-in for an entity, character by character; ``turn`` gives another after a clash."""
    noise = F.sha2(F.concat_ws(":", F.col("_secret"), kind, entity, turn.cast("string")), 512)
    domain_end = F.length(entity) - F.length(F.substring_index(entity, ".", -1))

    def other(c: Column, i: Column) -> Column:
        draw = F.conv(F.substring(noise, F.pmod(i * 3, F.lit(125)) + 1, F.lit(4)), 16, 10).cast("int")
        out = c
        for letters in ALPHABETS:
            out = F.when(F.lit(letters).contains(c), F.substring(F.lit(letters), F.pmod(draw, F.lit(len(letters))) + 1, F.lit(1))).otherwise(out)
        fixed = ((kind == "email") & (i >= domain_end)) | (kind.isin("phone", "card") & (i == 0)) | ((kind == "iban") & (i < 2))
        return F.when(fixed, c).otherwise(out)

    spelt = F.array_join(F.transform(F.split(entity, ""), other), "")
    octets = F.array_join(F.transform(F.array(*[F.lit(k) for k in range(4)]), lambda k: (
        F.conv(F.substring(noise, k * 4 + 1, F.lit(4)), 16, 10).cast("int") % 223 + 1).cast("string")), ".")
    return F.when(kind == "ip", octets).when(kind == "given", F.col("_given")[entity]).otherwise(spelt)


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """(kind, entity, surrogate) with a surrogate of its own for every distinct entity, itself no real entity."""
    real = stored(entities.select("kind", "entity").distinct(), "entities")
    taken, waiting, turn = None, real, 0
    while True:
        drawn = _with_secret(waiting, secret).select("kind", "entity", _surrogate(F.col("kind"), F.col("entity"), F.lit(turn)).alias("surrogate"))
        names = drawn.where("kind = 'given'")
        fresh = drawn.where("kind != 'given'").join(real.select("kind", F.col("entity").alias("surrogate")), ["kind", "surrogate"], "left_anti")
        if taken is not None:
            fresh = fresh.join(taken.select("kind", "surrogate"), ["kind", "surrogate"], "left_anti")
        won = fresh.groupBy("kind", "surrogate").agg(F.min("entity").alias("entity")).select("kind", "entity", "surrogate")
        won = won.union(names.select("kind", "entity", "surrogate"))
        taken = stored(won if taken is None else taken.union(won), "surrogates")
        waiting = real.join(taken, ["kind", "entity"], "left_anti")
        turn += 1
        if waiting.isEmpty() or turn == 64:  # formats of very few values can run out
            break
    spare = F.concat(F.lit("["), F.upper("kind"), F.lit("-"), F.substring(F.sha2(F.concat("_secret", "entity"), 256), 1, 16), F.lit("]"))
    return taken.union(_with_secret(waiting, secret).select("kind", "entity", spare))


def _laid_over(match: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate in the format of one occurrence: its separators for numbers, its capitals for words."""
    digits = F.aggregate(F.split(match, ""), F.struct(F.lit(1).alias("at"), F.lit("").alias("out")), lambda s, c: F.when(
        c.rlike(r"^\d$"), F.struct((s["at"] + 1).alias("at"), F.concat(s["out"], F.substring(surrogate, s["at"], F.lit(1))).alias("out"))).otherwise(
        F.struct(s["at"].alias("at"), F.concat(s["out"], c).alias("out"))), lambda s: s["out"])
    capitals = F.array_join(F.transform(F.split(surrogate, ""), lambda c, i: F.when(
        F.substring(match, i + 1, F.lit(1)).rlike(r"^\p{Lu}$"), F.upper(c)).otherwise(c)), "")
    return (F.when(surrogate.startswith("["), surrogate).when(kind.isin(*DIGIT_KINDS), digits)
            .when(kind == "given", F.initcap(surrogate)).otherwise(capitals))


def replace_personal_data(docs: DataFrame, secret: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, ``text`` with surrogates, and ``n_replaced``.

    Rows without personal data, null and empty texts come back unchanged with 0.
    Equal rows stay equal rows; other columns are ignored.
    """
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"), F.xxhash64(text).alias("_hash"))
    # an outer explode, since Spark would search every text a second time to filter for an inner one
    found = rows.select("_key", "_hash", F.posexplode_outer(F.regexp_extract_all("_text", F.lit(PATTERN), F.lit(0))).alias("_at", "_match")).where("_match is not null")
    found = found.withColumn("kind", _kind(F.col("_match"))).withColumn("entity", _entity(F.col("kind"), F.col("_match")))
    found = stored(found, "personal-data")
    named = found.join(assign_surrogates(found, secret), ["kind", "entity"])
    named = named.withColumn("new", _laid_over(F.col("_match"), F.col("kind"), F.col("surrogate")))
    names = [F.map_from_entries(F.collect_set(F.when(F.col("kind") == kind, F.struct("_match", "new")))).alias(f"_{kind}") for kind in NAME_KINDS]
    per_text = (named.groupBy(F.col("_key").alias("_of"), F.col("_hash").alias("_same"))
                .agg(F.array_sort(F.collect_set(F.struct("_at", "new"))).alias("_new"), *names))

    def lone(word: Column) -> Column:
        """The surrogate of a name that stands by itself, null for other words."""
        return F.when(word.rlike(r"^\p{Lu}"), F.coalesce(*[F.try_element_at(F.col(f"_{kind}"), word) for kind in NAME_KINDS]))

    # the text between the places found, cut into words only where the text holds names
    between = F.transform(F.split("_text", PATTERN, -1), lambda p: F.when(
        F.size("_surname") + F.size("_given") > 0, F.split(p, EDGES, -1)).otherwise(F.array(p)))
    cut = (rows.join(per_text, F.col("_key").eqNullSafe(F.col("_of")) & (F.col("_hash") == F.col("_same")), "left")
           .withColumn("_between", F.when(F.col("_new").isNotNull(), between)))
    joined = F.array_join(F.transform("_between", lambda words, i: F.concat(
        F.array_join(F.transform(words, lambda w: F.coalesce(lone(w), w)), ""), F.coalesce(F.get(F.col("_new"), i)["new"], F.lit("")))), "")
    again = F.size(F.filter(F.flatten("_between"), lambda w: lone(w).isNotNull()))
    return cut.select(F.col("_key").alias(key), F.when(F.col("_new").isNull(), F.col("_text")).otherwise(joined).alias(text),
                      F.when(F.col("_new").isNull(), 0).otherwise(F.size("_new") + again).cast("long").alias("n_replaced"))
