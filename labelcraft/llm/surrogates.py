"""Personal data replaced by surrogates that look alike, with column expressions only.

1. A pattern finds entities in the texts; each distinct one is reduced to an
   *identity*, so that two ways of writing a phone number, or a surname with
   and without a first name, lead to the same surrogate.
2. A keyed hash of the identity picks a surrogate of the same kind: numbers
   keep their digits' places, card numbers their check digit, names their
   gender and script.
3. Surrogates that coincide, or that equal an identity found in the texts, are
   drawn anew until all are distinct.
4. Each occurrence takes the surrogate in its own format. So do the words of a
   name where the same document has them without a title.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelcraft.llm.rows import packed, unpacked
from labelcraft.llm.storage import stored
from labelcraft.session import read_table, workspace_root
from labelcraft.sources import files

KEY_CONF = "spark.labelcraft.surrogates.key"

# Titles that tell the gender of the name after them.
MALE = "Mr|Herr|Señor|Monsieur|Sir|Господин|Κύριος"
FEMALE = "Mrs|Ms|Miss|Frau|Señora|Madame|Госпожа|Κυρία"

# Word characters of any script, as a range that is quick to test.
WORD = r"\w\x{C0}-\x{10FFFF}"

# A word of a name, without the ending of a possessive.
NAME = r"\p{Lu}(?:(?!['-]s(?!\p{L}))['-]?\p{L})+"
MENTION = rf"(?<!\p{{L}}){NAME}"

# Phone numbers: groups of three and four digits at the end, a country code and
# any groups, or ten digits that can be a North American number.
PHONES = [
    r"(?<!\w)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3}[ .-]\d{4}(?!\w)",
    r"(?<!\w)\+\d(?:[ .-]?\(?\d\)?){7,14}(?!\w)",
    r"(?<![\w.])[2-9]\d\d[2-9]\d{6}(?!\w)",
]
COUNTRY = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

PATTERNS = {
    "email": rf"(?<![{WORD}.%+-])[{WORD}.%+-]++@[{WORD}-]+(?:\.[{WORD}-]+)+",
    "address": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)",
    "account": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "secret": r"(?<!\w)(?:[0-9a-f]{32,}|[0-9A-F]{32,}|(?:sk|pk|ghp|AKIA)[-_]?[A-Za-z0-9]{16,})(?!\w)",
    "card": r"(?<![\w+])\d(?:[ -]?\d){12,18}(?!\w)",
    "phone": "|".join(PHONES),
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "name": rf"(?=[MHSFГΚ])(?<!\p{{L}})(?:{MALE}|{FEMALE})\.? {NAME}(?: {NAME})?",
}
SEPARATORS = r"[ ()+.-]"
NAME_KINDS = ["male", "female", "family"]
ENTITY = "|".join(PATTERNS.values())
# Every entity has a digit, an at sign or a title; texts without are not searched.
HINT = rf"[0-9@]|(?=[MHSFГΚ])(?:{MALE}|{FEMALE})\.? "

SYLLABLES = {
    "latin": ["ba", "de", "fi", "ga", "jo", "ka", "le", "mi", "no", "pe", "ra", "so", "ta", "ve", "wi", "zo"],
    "cyrillic": ["ба", "ве", "га", "до", "зи", "ка", "ле", "ми", "но", "пе", "ра", "со", "та", "фе", "ни", "ло"],
    "greek": ["βα", "γε", "δι", "ζο", "θα", "κε", "λι", "μο", "να", "πε", "ρι", "σο", "τα", "φε", "χι", "ξο"],
}
ENDINGS = {"latin": ("n", "na", "r"), "cyrillic": ("н", "на", "в"), "greek": ("ς", "α", "κη")}


def _kind(value: Column) -> Column:
    kind = F.lit("name")
    for name in reversed([n for n in PATTERNS if n != "name"]):
        kind = F.when(value.rlike(f"^(?:{PATTERNS[name]})$"), name).otherwise(kind)
    return kind


def _identity() -> Column:
    """What stays equal however an entity is written."""
    plain = F.lower(F.regexp_replace("part", SEPARATORS, ""))
    national = F.regexp_replace(F.regexp_replace("part", COUNTRY, ""), SEPARATORS, "")
    return F.when(F.col("kind") == "phone", F.substring(national, -10, 10)).when(F.col("kind").isin("email", "address", *NAME_KINDS), F.lower("part")).otherwise(plain)


def _draw(at: Column) -> Column:
    """The ``at``-th number, 0 to 255, that the hash ``noise`` holds."""
    return F.conv(F.substr("noise", 2 * F.pmod(at, F.lit(64)) + 1, F.lit(2)), 16, 10).cast("int")


def _scrambled(text: Column) -> Column:
    """Digits for digits and letters for letters; hexadecimal text stays so."""
    hexadecimal = text.rlike("^[0-9a-f]+$")

    def character(c: Column, at: Column) -> Column:
        letter = F.char(97 + F.pmod(_draw(at), F.when(hexadecimal, 6).otherwise(26)))
        return F.when(c.rlike("[0-9]"), (_draw(at) % 10).cast("string")).when(c.rlike(r"\p{L}"), letter).otherwise(c)

    return F.array_join(F.transform(F.split(text, ""), character), "")


def _new_name() -> Column:
    """A made-up name of the same script; given names end by gender."""
    built = F.lit(None).cast("string")
    for script, syllables in SYLLABLES.items():
        choices = F.array(*map(F.lit, syllables))
        word = F.transform(F.sequence(F.lit(1), 3 + F.col("attempt")), lambda k: F.get(choices, _draw(k) % 16))
        male, female, family = ENDINGS[script]
        ending = F.when(F.col("kind") == "male", male).when(F.col("kind") == "female", female).otherwise(family)
        fits = F.lit(True) if script == "latin" else F.col("identity").rlike(rf"^\p{{Is{script.title()}}}")
        built = F.when(fits, F.concat(F.array_join(word, ""), ending)).otherwise(built)
    return built


def _surrogate() -> Column:
    """A surrogate identity drawn from ``noise`` for ``kind`` and ``identity``."""
    octets = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda k: (1 + _draw(k) % 254).cast("string")), ".")
    mail = F.concat(_scrambled(F.substring_index("identity", "@", 1)), F.lit("@"), F.substring("noise", 100, 6), F.lit(".example.org"))
    digits = F.concat(F.substring("identity", 1, 1), F.expr("substr(scrambled, 2, length(identity) - 2)"))
    checked = F.get(F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(digits, d.cast("string"))), lambda x: F.call_function("luhn_check", x)), F.lit(0))
    card = F.when(F.call_function("luhn_check", F.col("identity")), checked).otherwise(F.col("scrambled"))
    account = F.concat(F.substring("identity", 1, 2), F.expr("substr(scrambled, 3)"))
    return (
        F.when(F.col("kind") == "address", octets).when(F.col("kind") == "email", mail).when(F.col("kind") == "card", card)
        .when(F.col("kind") == "account", account).when(F.col("kind").isin(*NAME_KINDS), _new_name()).otherwise(F.col("scrambled"))
    )


def distinct_surrogates(identities: DataFrame, key: str) -> DataFrame:
    """``kind, identity, surrogate`` with one surrogate for each identity.

    No two identities of a kind share one, and none equals an identity.
    """
    taken = stored(identities.select("kind", F.col("identity").alias("surrogate")))
    left, done, attempt = identities, None, 0
    while True:
        noise = F.sha2(F.concat_ws("\x1f", F.lit(key), "kind", "identity", F.lit(attempt)), 512)
        drawn = left.select("kind", "identity", noise.alias("noise"), F.lit(attempt).alias("attempt"))
        drawn = drawn.withColumn("scrambled", _scrambled(F.col("identity"))).select("kind", "identity", _surrogate().alias("surrogate"))
        drawn = stored(drawn)
        first = drawn.groupBy("kind", "surrogate").agg(F.min("identity").alias("identity"))
        good = stored(first.join(taken, ["kind", "surrogate"], "left_anti").select("kind", "identity", "surrogate"))
        done = good if done is None else done.unionByName(good)
        left = stored(left.join(good, ["kind", "identity"], "left_anti"))
        if left.isEmpty():
            return done
        taken, attempt = taken.unionByName(good.select("kind", "surrogate")), attempt + 1


def _formatted() -> Column:
    """``surrogate`` written as ``part`` is: letters and digits are exchanged
    from the end on, in the same case, and everything else stays."""
    fresh = F.regexp_replace("surrogate", SEPARATORS, "")
    places = F.split("part", "")

    def character(c: Column, at: Column) -> Column:
        later = F.length(F.regexp_replace(F.array_join(F.slice(places, at + 2, F.size(places)), ""), SEPARATORS, ""))
        new = F.substr(fresh, F.length(fresh) - later, F.lit(1))
        return F.when(c.rlike(SEPARATORS) | (later >= F.length(fresh)), c).when(c.rlike(r"\p{Lu}"), F.upper(new)).otherwise(new)

    written = F.array_join(F.transform(places, character), "")
    name = _name_like(F.col("part"), F.col("surrogate"))
    return F.when(F.col("kind").isin("email", "address"), F.col("surrogate")).when(F.col("kind").isin(*NAME_KINDS), name).otherwise(written)


def _name_like(word: Column, surrogate: Column) -> Column:
    """``surrogate`` in capitals if ``word`` is, else with a capital first."""
    return F.when(F.upper(word) == word, F.upper(surrogate)).otherwise(F.initcap(surrogate))


def _renamed(text: Column, names: Column) -> Column:
    """``text`` with surrogates for the capitalised words that ``names`` maps."""
    words = F.regexp_extract_all(text, F.lit(MENTION), F.lit(0))
    new = F.transform(words, lambda w: F.coalesce(_name_like(w, F.try_element_at(names, F.lower(w))), w))
    return F.array_join(F.zip_with(F.split(text, MENTION, -1), new, lambda gap, w: F.concat(gap, F.coalesce(w, F.lit("")))), "")


def _parts(values: DataFrame) -> DataFrame:
    """The parts of each entity that have a surrogate of their own: the words
    of a name, or else the whole."""
    values = values.withColumn("kind", _kind(F.col("value")))
    title = F.when(F.col("kind") == "name", F.regexp_extract("value", rf"^(?:{MALE}|{FEMALE})\.? ", 0)).otherwise("")
    values = values.withColumn("title", title).withColumn("rest", F.expr("substr(value, length(title) + 1)"))
    words = F.when(F.col("kind") == "name", F.split("rest", " ")).otherwise(F.array("rest"))
    parts = values.select("value", "kind", "title", F.size(words).alias("n"), F.posexplode(words).alias("at", "part"))
    gender = F.when(F.col("title").rlike(rf"^(?:{MALE})\.? $"), "male").otherwise("female")
    kind = F.when(F.col("kind") != "name", F.col("kind")).when(F.col("at") == F.col("n") - 1, "family").otherwise(gender)
    return parts.withColumn("kind", kind).withColumn("identity", _identity())


def replaced_entities(documents: DataFrame, key: str) -> DataFrame:
    """``documents(doc_id, text, ...)`` with surrogates for personal data.

    Found are e-mail and network addresses, bank accounts, card, phone and
    social security numbers, secrets, and names after a title. Capitalised
    words of such a name are also replaced elsewhere in the same text.
    ``n_entities``, which leaves these out, is added, or replaced if the input
    has that name; other columns are kept.
    Equal entities get equal surrogates in all documents under one ``key``.
    Null texts stay null and hold no entities. Rows with equal ids and texts
    get equal results.
    """
    personal = F.coalesce(F.col("text").rlike(HINT) & F.col("text").rlike(ENTITY), F.lit(False))
    entities = F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))
    found = documents.where(personal).select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("digest"), entities.alias("all"))
    places = stored(found.dropDuplicates(["id", "digest"]).select("id", "digest", F.posexplode("all").alias("at", "value")))

    parts = stored(_parts(places.select("value").distinct()))
    surrogates = distinct_surrogates(parts.select("kind", "identity").distinct(), key)
    drawn = stored(parts.join(surrogates, ["kind", "identity"]))
    written = drawn.select("value", "title", F.struct("at", _formatted().alias("new")).alias("new"))
    new = F.concat("title", F.array_join(F.transform(F.sort_array(F.collect_list("new")), lambda x: x["new"]), " "))
    replacements = stored(written.groupBy("value", "title").agg(new.alias("new")))

    in_order = F.transform(F.sort_array(F.collect_list(F.struct("at", "new"))), lambda x: x["new"])
    per_text = stored(places.join(replacements, "value").groupBy("id", "digest").agg(in_order.alias("new")))
    # A word that is a given and a family name in one text is taken as the latter.
    names = drawn.where(F.col("kind").isin(*NAME_KINDS)).select("value", "identity", F.struct("kind", "surrogate").alias("name"))
    names = places.join(names, "value").groupBy("id", "digest", "identity").agg(F.min("name").alias("name"))
    names = names.groupBy("id", "digest").agg(F.map_from_entries(F.collect_list(F.struct("identity", "name.surrogate"))).alias("names"))
    per_text = stored(per_text.alias("t").join(names.alias("n"), F.expr("t.id <=> n.id and t.digest = n.digest"), "left").select("t.*", "names"))

    # Only texts with entities are shuffled; all others go straight to the result.
    rows = packed(documents.where(personal), id=F.col("doc_id"), digest=F.xxhash64("text")).alias("r")
    rows = rows.join(per_text.alias("e"), F.expr("r.id <=> e.id and r.digest = e.digest")).select("row", "new", "names")
    text = F.col("row").getField("text")
    between = F.split(text, ENTITY, -1)
    between = F.when(F.col("names").isNull(), between).otherwise(F.transform(between, lambda gap: _renamed(gap, F.col("names"))))
    filled = F.array_join(F.zip_with(between, "new", lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")
    replaced = unpacked(rows, documents.columns, text=filled, n_entities=F.size("new").cast("long"))
    return replaced.unionByName(documents.where(~personal).withColumn("n_entities", F.lit(0).cast("long")))


def workspace_key(spark: SparkSession) -> str:
    """A secret key drawn at random for this workspace when it is first needed."""
    path = f"{workspace_root(spark)}/surrogates.key"
    if not files.exists(spark, path):
        files.write_text(spark, path, secrets.token_hex(32))
    return files.read_text(spark, path)


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` with surrogates drawn under the key in ``KEY_CONF``, or
    that of the workspace where none is set."""
    key = spark.conf.get(KEY_CONF, None) or workspace_key(spark)
    return replaced_entities(read_table(spark, data_dir, "documents"), key)
