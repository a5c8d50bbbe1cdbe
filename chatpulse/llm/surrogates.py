"""Personal data replaced by surrogates of the same kind.

E-mail addresses, phone numbers, card numbers, IP addresses, and names after
a title are found by patterns. A name found after a title is replaced wherever
it stands as a word in the same text. A surrogate follows from a secret key and the
entity, so one person or number gets the same surrogate in all texts. It
keeps the kind, the script, upper and lower case, punctuation, a number's
country code, an address's top-level domain, and the last letter of a name,
which with the title left in place agrees with its gender. Surrogates that
two entities share, or that equal an entity found in the texts, are drawn
again until none is left. They grow by a character if that takes long, so it
ends however many entities of one form there are (only IP addresses keep their
length: there are 4 billion of them).

Everything is DataFrame expressions and joins. Nulls stay null. Repeated rows
get equal texts. An empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm.tables import documents, stored

TITLES = ("Mr", "Mrs", "Ms", "Miss", "Dr", "Herr", "Frau", "Monsieur", "Madame", "Mme", "Señor", "Señora", "Sr", "Sra",
          "Signor", "Signora", "Господин", "Госпожа", "Κύριος", "Κυρία")
TITLE = rf"(?:{'|'.join(TITLES)})\.?"
NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{L}{1,30}(?:-\p{L}{1,30})?"
PATTERN = "|".join((
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)",
    r"\+(?=\d(?:[ .-]?\d){6})\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\d)",
    r"(?<![\d.])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d)",
    # National numbers: area code and two groups, a leading 0, or pairs.
    r"(?<![\d.+])(?<!\d[ -])(?:(?:1[ .-])?\d{3}([ .-])\d{3}\1\d{4}|0[1-9]\d{8,9}|0[1-9]([ .-]?)\d{2}(?:\2\d{2}){3}"
    r"|0[1-9]\d{0,3}[ /-](?:\d{5,8}|\d{3,4}[ -]\d{3,5})|[6-9]\d{2}(?: \d{2}){3})(?![ -]?\d)",
))
#: The parts of a name after its title, with initials and particles between.
TITLED = rf"(?<!\p{{L}})(?:{TITLE}\s)+(?:(?:{NAME}|\p{{Lu}}\.|van|von|der|den|de|del|della|di|da|du|la|le|zu)\s){{0,8}}{NAME}"
#: Letters and digits are replaced within their row.
ALPHABETS = ("0123456789", "aeiouy", "bcdfghjklmnpqrstvwxz", "àâäáãåèéêëìíîïòóôöõùúûüÿæœø", "ßçñ",
             "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ")
PLAIN = r"[^\p{L}\p{N}]"
#: After so many draws a surrogate grows by a character.
DRAWS = 6
DEFAULT_KEY = "set a key of your own"


def _parts(entity: Column) -> list[Column]:
    """Kind, fixed head, body, and fixed tail of an entity."""
    kind = (F.when(F.contains(entity, F.lit("@")), "email").when(entity.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), "ip")
            .when(entity.rlike(r"^\p{L}"), "name")
            .when(entity.rlike(r"^\+|\(") | (F.length(F.regexp_replace(entity, PLAIN, "")) < 13), "phone").otherwise("card"))
    head = F.when(kind == "phone", F.regexp_extract(entity, r"^\+\d{1,3}(?=[ (.-])|^0", 0)).otherwise("")
    tail = F.when(kind == "email", F.regexp_extract(entity, r"\.[A-Za-z]+$", 0)).when(kind == "name", F.right(entity, F.lit(1))).otherwise("")
    body = F.substr(entity, F.length(head) + 1, F.length(entity) - F.length(head) - F.length(tail))
    return [kind.alias("kind"), head.alias("head"), body.alias("body"), tail.alias("tail")]


def _drawn(key: str) -> Column:
    """The surrogate of `core`, a lower-case body without punctuation (of an
    IP address: with it), at a given number of draws."""
    stream = F.sha2(F.concat_ws("|", F.lit(key), "kind", "core", "tail", F.col("draws").cast("string")).cast("binary"), 512)
    number = lambda i: F.conv(F.substr(stream, F.pmod(i * 3, F.lit(124)) + 1, F.lit(4)), 16, 10).cast("int")

    def char(i: Column) -> Column:
        old = F.substr(F.col("core"), i, F.lit(1))
        new = F.when(F.lit(False), old)
        for row in ALPHABETS:
            at = F.instr(F.lit(row), old)
            new = new.when(at > 0, F.substr(F.lit(row), F.pmod(at + number(i), F.lit(len(row))) + 1, F.lit(1)))
        return new.otherwise(old)

    more = F.floor(F.col("draws") / DRAWS).cast("int")
    row = F.when(F.col("kind").isin("name", "email"), ALPHABETS[2]).otherwise(ALPHABETS[0])
    extra = F.transform(F.sequence(F.lit(0), more), lambda i: F.when(i > 0, F.substr(row, F.pmod(number(i + 31), F.length(row)) + 1, F.lit(1))).otherwise(""))
    letters = F.transform(F.sequence(F.lit(1), F.greatest(F.length("core"), F.lit(1))), char)
    octets = F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: (F.pmod(number(i), F.lit(254)) + 1).cast("string"))
    return F.when(F.col("kind") == "ip", F.array_join(octets, ".")).otherwise(F.array_join(F.concat(letters, extra), ""))


def draw(entities: DataFrame, key: str) -> DataFrame:
    """(kind, core, tail, surrogate) of distinct entities: no two of a kind
    with equal surrogates, and none that equals an entity. Each round draws only
    for the entities whose surrogate was taken; earlier draws stand."""
    forms = stored(entities.select("kind", "core", "tail").distinct(), "forms")
    taken = forms.select("kind", F.col("core").alias("surrogate"), "tail")
    same, pending, settled, draws = ["kind", "surrogate", "tail"], forms, None, 0
    while True:
        drawn = stored(pending.withColumn("draws", F.lit(draws)).withColumn("surrogate", _drawn(key)).drop("draws"), "surrogates")
        first = drawn.groupBy(same).agg(F.min("core").alias("core"))
        good = stored(drawn.join(first, [*same, "core"], "left_semi").join(taken, same, "left_anti"), "settled")
        settled = good if settled is None else settled.unionByName(good)
        taken = taken.unionByName(good.select(same))
        pending = stored(drawn.join(good, ["kind", "core", "tail"], "left_anti").select("kind", "core", "tail"), "pending")
        if pending.isEmpty():
            return settled.select("kind", "core", "tail", "surrogate")
        draws += 1


def _dressed() -> Column:
    """The surrogate with the case and punctuation of the entity's body."""
    def char(i: Column) -> Column:
        old = F.substr(F.col("body"), i, F.lit(1))
        new = F.substr(F.col("surrogate"), F.length(F.regexp_replace(F.substr(F.col("body"), F.lit(1), i), PLAIN, "")), F.lit(1))
        return F.when(old.rlike(PLAIN), old).when(old != F.lower(old), F.upper(new)).otherwise(new)

    chars = F.array_join(F.transform(F.sequence(F.lit(1), F.greatest(F.length("body"), F.lit(1))), char), "")
    extra = F.substr(F.col("surrogate"), F.length("core") + 1, F.length("surrogate"))
    return F.concat("head", F.when(F.col("kind") == "ip", F.col("surrogate")).otherwise(F.concat(chars, extra)), "tail")


def _with_names(found: Column) -> Column:
    """The pattern of a text: the general one, and the names that `found`
    has after titles, in capitals too. Longer names come before their beginnings."""
    titled = F.filter(found, lambda x: x.rlike(r"^\p{L}[^@]*$"))
    part = F.lit(rf"(?<![\p{{L}}'’-])(?!{TITLE}(?!\p{{L}})){NAME}")
    names = F.flatten(F.transform(titled, lambda x: F.regexp_extract_all(x, part, F.lit(0))))
    names = F.sort_array(F.array_distinct(F.concat(names, F.transform(names, F.upper))), asc=False)
    recurring = F.concat(F.lit(PATTERN + r"|(?<!\p{L})(?:"), F.array_join(names, "|"), F.lit(r")(?!\p{L})"))
    return F.when(F.size(names) > 0, recurring).otherwise(PATTERN)


def _may_hold(text: Column) -> Column:
    """A quick test that every text with personal data passes: a digit, an @, or a title."""
    marks = [F.contains(text, F.lit(x)) for x in ("@", *(t for t in TITLES if not any(t != o and t.startswith(o) for o in TITLES)))]
    return reduce(Column.__or__, marks) | text.rlike("[0-9]")


def _once(rows: DataFrame, into: str, value: Column) -> DataFrame:
    """`rows` with a column that is worked out once for each row: filters on it
    are not moved below the generator, where they would work it out again."""
    return rows.select("*", F.explode(F.array(F.struct(value.alias(into)))).alias("_one")).select(*rows.columns, f"_one.{into}")


def replace(docs: DataFrame, key: str = DEFAULT_KEY, text: str = "text", count: str = "n_replaced") -> DataFrame:
    """`docs` with surrogates in the text, and the number of places."""
    found = F.when(_may_hold(F.col(text)), F.regexp_extract_all(F.col(text), F.lit(f"{PATTERN}|{TITLED}"), F.lit(0)))
    marked = _once(docs, "_found", found)
    clean = marked.where(F.coalesce(F.size("_found"), F.lit(0)) <= 0).drop("_found").withColumn(count, F.lit(0).cast("long"))
    private = _once(marked.where(F.size("_found") > 0), "_pattern", _with_names(F.col("_found"))).drop("_found")
    private = _once(private, "_found", F.regexp_extract_all(F.col(text), F.col("_pattern"), F.lit(0)))
    private = private.withColumn("_text", F.md5(F.col(text).cast("binary")))
    spots = stored(private.select("_text", F.explode("_found").alias("entity")).distinct(), "entities")
    plain = F.when(F.col("kind") == "ip", F.col("body")).otherwise(F.lower(F.regexp_replace("body", PLAIN, "")))
    entities = spots.select("entity").distinct().select("entity", *_parts(F.col("entity"))).withColumn("core", plain)
    entities = entities.withColumn("low", F.lower("tail"))
    surrogates = draw(entities.select("kind", "core", F.col("low").alias("tail")), key).withColumnRenamed("tail", "low")
    named = entities.join(surrogates, ["kind", "core", "low"]).select("entity", _dressed().alias("surrogate"))
    by_text = spots.join(named, "entity").groupBy("_text").agg(F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("_new"))
    between = F.split(F.col(text), F.col("_pattern"), -1)
    whole = F.zip_with(between, F.col("_found"), lambda a, b: F.concat(a, F.coalesce(F.try_element_at(F.col("_new"), b), F.lit(""))))
    rebuilt = private.join(by_text, "_text").withColumn(text, F.array_join(whole, "")).withColumn(count, F.size("_found").cast("long"))
    return clean.unionByName(rebuilt.select(*clean.columns))


def document_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document with its personal data replaced."""
    return replace(documents(spark, data_dir).select("doc_id", "text"))
