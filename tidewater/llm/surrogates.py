"""Replace personal data by keyed surrogates of the same type and format.

Found are e-mail addresses, phone numbers, IPv4 addresses, card numbers and
names after a form of address, and later in such a text the same names without it. A surrogate depends on a secret key and on the
entity without its case and punctuation, so all mentions of an entity, in any
document and spelling, get the same one. It keeps the format: digits stay
digits, letters keep case, separators stay, country codes stay, names keep gender,
script and number of parts, and e-mail domains become names under a reserved domain.
First and family names are entities of their own, so "Mr John Smith" and "Mr Smith" share a family name.

Different entities must stay different. Their surrogates are compared over
the whole corpus, with each other and with the entities themselves. Those that clash draw
again until none do, and texts that mention them use the later draw. Later draws are
longer, so there are enough of them for any number of entities.

Everything runs in built-in SQL functions. Null texts stay null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.frames import documents, narrow, stored

EMAIL = r"(?<![\w.%+-])[\w.%+-]++@(?:[A-Za-z0-9-]++\.)+[A-Za-z]{2,}"
IP = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)"
PHONE = r"(?<![\w])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\w)"
#: Numbers without a country code: three, three and four digits, or an area code that begins with 0.
NATIONAL = (r"(?<![\w+]|\d[.-])(?:(?:1[ .-])?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
            r"|(?:\(0\d{1,4}\) ?|0\d{2,4}[ /-])\d{3,4}(?:[ -]?\d{2,4}){1,3})(?!\w|[.-]\d)")
#: Cards of 13 to 19 digits: in groups of four, as 4-6-4 or 4-6-5, or in one piece.
CARD = (r"(?<!\w)(?:(?:5[0678]|6\d)\d\d(?: \d{4}){3} \d{3}|(?:\d{4}[ -]?){3}\d{4}(?:-?\d{3})?"
        r"|3\d{3}[ -]?\d{6}[ -]?\d{4,5}|4\d{12}|(?:5[0678]|6\d)\d{11,17})(?!\w)")
#: Forms of address by the gender of the names that follow.
TITLES = {"m": "Mr|Herr|Monsieur|Señor|господин", "f": "Mrs|Ms|Miss|Frau|Madame|Señora|госпожа"}
TITLE = rf"(?:{'|'.join(TITLES.values())})\.? "
PERSON = r"\p{Lu}\p{L}+(?: \p{Lu}\p{L}+)?"
NAME = rf"(?<!\w){TITLE}{PERSON}"
ENTITY = f"(?U)(?:{'|'.join((EMAIL, IP, PHONE, NATIONAL, CARD, NAME))})"
#: A quick test that most texts fail.
HINT = f"[0-9@]|{'|'.join(TITLES.values())}"

#: A first name as an entity: its gender, then the name.
FIRST_NAME = "^[mf] "
#: First names by gender and script, and the syllables of other names by script.
FIRST = {
    "m": (("Adam", "Bruno", "Carl", "David", "Erik", "Felix", "Hugo", "Ivan"), ("Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Лев")),
    "f": (("Alma", "Berta", "Clara", "Diana", "Elsa", "Flora", "Greta", "Irma"), ("Алла", "Вера", "Галина", "Дарья", "Елена", "Жанна", "Инна", "Лидия")),
}
SYLLABLES = (("ba", "de", "fi", "go", "ku", "la", "me", "ni", "ro", "su", "ta", "ve", "wi", "zo", "ha", "je"),
             ("ба", "ве", "ги", "до", "ку", "ла", "ме", "ни", "ро", "су", "та", "фе", "хи", "шо", "жа", "зе"))


def canonical(entity: Column) -> Column:
    """The entity without case and punctuation; dots tell IP addresses apart, a space tells first names apart."""
    kept = F.when(F.regexp_like(entity, F.lit(f"^{IP}$|{FIRST_NAME}")), entity).otherwise(F.regexp_replace(entity, r"[^\p{L}\p{N}@]", ""))
    return F.lower(kept)


class Surrogates:
    """Surrogates under one key. ``entity`` is a mention, ``draw`` counts up from 0."""

    def __init__(self, key: str):
        self.key = key

    def _number(self, what: Column, draw: Column, place: Column, below: int) -> Column:
        """A keyed number in 0 .. below-1 for a place in an entity."""
        digest = F.sha2(F.concat_ws("\n", F.lit(self.key), what, draw, F.floor(place / 8)), 256)
        return (F.conv(F.substring(digest, (place % 8) * 8 + 1, F.lit(8)), 16, 10).cast("long") % below).cast("int")

    def _recoded(self, text: Column, what: Column, draw: Column) -> Column:
        """``text`` with new letters and digits at the places of the old ones."""
        spelled = lambda i: F.char_length(F.regexp_replace(F.substring(text, F.lit(1), i), r"[^\p{L}\p{N}]", ""))

        def swap(char: Column, i: Column) -> Column:
            number = lambda below: self._number(what, draw, spelled(i), below)
            letter = F.char(97 + number(26))
            return (F.when(F.regexp_like(char, F.lit("[0-9]")), number(10).cast("string"))
                    .when(F.regexp_like(char, F.lit(r"\p{Lu}")), F.upper(letter))
                    .when(F.regexp_like(char, F.lit(r"\p{L}")), letter).otherwise(char))

        return F.array_join(F.transform(F.split(text, ""), swap), "")

    def _name(self, entity: Column, what: Column, draw: Column) -> Column:
        cyrillic = F.regexp_like(entity, F.lit(r"\p{IsCyrillic}")).cast("int")
        pick = lambda lists, place: F.element_at(F.element_at(F.array(*[F.array(*map(F.lit, x)) for x in lists]), cyrillic + 1),
                                                 self._number(what, draw, place, len(lists[0])) + 1)
        spelled = lambda n: F.initcap(F.array_join(F.transform(F.sequence(F.lit(1), n), lambda place: pick(SYLLABLES, place)), ""))
        first = F.when(entity.startswith("f "), pick(FIRST["f"], F.lit(0))).otherwise(pick(FIRST["m"], F.lit(0)))
        first = F.concat(F.substring(entity, 1, 2), first, F.when(draw > 0, F.concat(F.lit("-"), spelled(draw + 1))).otherwise(""))
        return F.when(F.regexp_like(entity, F.lit(FIRST_NAME)), first).otherwise(spelled(draw + 4))

    def of(self, entity: Column, draw: Column) -> Column:
        what = canonical(entity)
        # The format is kept for the first draws; where they all clash, it has too few surrogates.
        longer = F.greatest(draw - 3, F.lit(0))
        local, domain = F.substring_index(entity, "@", 1), F.substring_index(what, "@", -1)
        host = F.concat(F.lit("@"), self._recoded(F.lit("aaaaaaaa"), domain, F.lit(0)), F.lit(".example.net"))
        shouted = F.regexp_like(entity, F.lit(r"\p{Lu}")) & ~F.regexp_like(entity, F.lit(r"\p{Ll}"))
        country = F.regexp_extract(entity, r"^(\+\d+|1(?=[ .-]))?", 0)
        number = F.substring(entity, F.char_length(country) + 1, F.char_length(entity))
        octets = F.transform(F.concat(F.split(entity, r"\."), F.array_repeat(F.lit("0"), longer)), lambda _, i: (self._number(what, draw, i, 254) + 1).cast("string"))
        return (F.when(entity.contains("@"), F.concat(self._recoded(F.concat(local, F.repeat(F.lit("a"), longer)), what, draw), F.when(shouted, F.upper(host)).otherwise(host)))
                .when(F.regexp_like(entity, F.lit(f"^{IP}$")), F.array_join(octets, "."))
                .when(F.regexp_like(entity, F.lit(r"^[+(]?[0-9]")), F.concat(country, self._recoded(F.concat(number, F.repeat(F.lit("0"), longer)), what, draw)))
                .otherwise(self._name(entity, what, draw)))


def mentions(text: Column, pattern: Column | None = None) -> Column:
    found = F.regexp_extract_all(text, F.lit(ENTITY) if pattern is None else pattern, F.lit(0))
    return F.when(F.regexp_like(text, F.lit(HINT)), found).otherwise(F.array().cast("array<string>"))


def name_title(mention: Column) -> Column:
    """The form of address that a mention begins with, or empty text."""
    return F.regexp_extract(mention, f"^{TITLE}", 0)


def entities_of(mention: Column, women: Column | None = None) -> Column:
    """The entities of a mention: the first and family name of a person, or the mention itself.
    ``women`` are names that need no form of address to count as a woman's."""
    title = name_title(mention)
    female = F.regexp_like(title, F.lit(f"^(?:{TITLES['f']})"))
    if women is not None:
        female |= F.array_contains(women, mention)
    words = F.split(F.substring(mention, F.char_length(title) + 1, F.char_length(mention)), " ")
    first = F.concat(F.when(female, "f ").otherwise("m "), words[0])
    name = F.when(F.size(words) > 1, F.array(first, words[1])).otherwise(words)
    return F.when(F.regexp_like(mention, F.lit(r"^\p{L}[^@]*$")), name).otherwise(F.array(mention))


def settle_draws(found: DataFrame, surrogates: Surrogates) -> DataFrame:
    """``what`` and ``draw`` of the entities of ``found`` (``what``, ``entity``)
    whose first surrogates clash, with the first draw that does not."""
    entities = found.groupBy("what").agg(F.min("entity").alias("entity")).withColumn("draw", F.lit(0))
    entities = stored(entities, "entities")
    while True:
        drawn = entities.withColumn("surrogate", canonical(surrogates.of(F.col("entity"), F.col("draw"))))
        # Of entities with one surrogate, the one that settled earliest keeps it.
        owners = drawn.groupBy("surrogate").agg(F.min(F.struct("draw", "what")).alias("owner"), F.count("*").alias("n"))
        # Common first names may stand for one another.
        real = entities.where(~F.regexp_like("what", F.lit(FIRST_NAME))).select(F.col("what").alias("surrogate"), F.lit(True).alias("real"))
        clashes = owners.join(real, "surrogate", "left").where("n > 1 or real")
        again = drawn.join(clashes, "surrogate").where("real or what != owner.what").select("what")
        again = stored(again, "clashes")
        if again.isEmpty():
            return entities.where("draw > 0").select("what", "draw")
        redo = again.withColumn("redo", F.lit(1))
        entities = stored(entities.join(redo, "what", "left").select("what", "entity", (F.col("draw") + F.coalesce("redo", F.lit(0))).alias("draw")), "entities")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text`` and the number of replacements in
    ``n_replaced``, which takes the place of a column of that name."""
    surrogates = Surrogates(key)
    found = docs.select("doc_id", F.explode(mentions(F.col("text"))).alias("mention"))
    found = found.select("doc_id", F.explode(entities_of(F.col("mention"))).alias("entity"))
    found = stored(found.withColumn("what", canonical(F.col("entity"))), "mentions")
    later = found.join(narrow(stored(settle_draws(found, surrogates), "draws")), "what").select("doc_id", "what", "draw").distinct()
    later = later.groupBy(F.col("doc_id").alias("draws of")).agg(F.map_from_entries(F.collect_list(F.struct("what", "draw"))).alias("later draws"))
    docs = docs.join(narrow(stored(later, "later")), F.col("doc_id").eqNullSafe(F.col("draws of")), "left")

    # Names that follow a form of address are found without it, too, the longer ones first.
    text, pattern, women = F.col("text"), F.col("entity pattern"), F.col("names of women")
    named = lambda titles: F.regexp_extract_all("text", F.lit(rf"(?U)(?<!\w)(?:{titles})\.? ({PERSON})"), F.lit(1))
    docs = docs.withColumns({"names found": named("|".join(TITLES.values())), "names of women": named(TITLES["f"])})
    again = F.concat(F.lit(ENTITY + r"|(?<!\w)(?:"), F.array_join(F.sort_array(F.array_distinct("names found"), asc=False), "|"), F.lit(r")(?!\w)"))
    docs = docs.withColumn("entity pattern", F.when(F.size("names found") > 0, again).otherwise(ENTITY))
    docs = docs.withColumn("mentions found", mentions(text, pattern))

    draw = lambda entity: F.coalesce(F.try_element_at("later draws", canonical(entity)), F.lit(0))
    part = lambda entity: F.regexp_replace(surrogates.of(entity, draw(entity)), FIRST_NAME, "")
    new = F.transform("mentions found", lambda m: F.concat(name_title(m), F.array_join(F.transform(entities_of(m, women), part), " ")))
    pieces = F.zip_with(F.split(text, pattern, -1), new, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit(""))))
    n_found = F.size("mentions found")
    replaced = F.when(n_found > 0, F.array_join(pieces, "")).otherwise(text)
    docs = docs.withColumns({"n_replaced": F.coalesce(n_found, F.lit(0)), "text": replaced})
    return docs.drop("draws of", "later draws", "names found", "names of women", "entity pattern", "mentions found")


def replace_in_documents(spark: SparkSession, tables: str, key: str = "tidewater") -> DataFrame:
    """Every document with surrogates in place of personal data."""
    return replace_personal_data(documents(spark, tables).select("doc_id", "text"), key)
