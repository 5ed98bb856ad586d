"""Replacing personal data by keyed surrogates of the same kind, with built-in Spark functions alone.

Detected are e-mail and IP addresses, telephone, payment card and social
security numbers, secrets that follow a word such as ``token``, given names
before a surname, and surnames after a title or a given name. Names found so are
replaced wherever else they stand in the same text. A surrogate
depends on the key and the value alone, so a value gets the same one in all
documents. It keeps what readers and parsers rely on: punctuation and country
code, a card's first digit and check digit, a name's gender, script and capitals.

All distinct values are compared over the whole corpus: a surrogate that two
values share, or that is itself a value of the corpus, is drawn anew.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import written

#: Common given names by gender and script; a name's surrogate is another of its list.
GIVEN_NAMES = {
    "female, Latin": ["Alice", "Amelia", "Anna", "Barbara", "Carmen", "Charlotte", "Claudia", "Elena", "Emily", "Emma",
                      "Isabel", "Jennifer", "Julia", "Laura", "Linda", "Lucia", "Margaret", "Maria", "Marie", "Mary",
                      "Olivia", "Patricia", "Sarah", "Sofia", "Sophie", "Susan"],
    "male, Latin": ["Andreas", "Antonio", "Carlos", "Charles", "Daniel", "David", "Diego", "Hans", "Henri", "James",
                    "Javier", "Jean", "John", "Jorge", "Lukas", "Manuel", "Michael", "Miguel", "Pablo", "Peter",
                    "Pierre", "Robert", "Stefan", "Thomas", "Walter", "William"],
    "female, Cyrillic": ["Анна", "Вера", "Елена", "Ирина", "Мария", "Наталья", "Ольга", "Светлана", "Татьяна", "Юлия"],
    "male, Cyrillic": ["Александр", "Алексей", "Борис", "Дмитрий", "Иван", "Михаил", "Николай", "Павел", "Сергей", "Юрий"],
}
TITLES = ["Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora"]
#: Parts of made-up surnames.
SYLLABLES = {"Latin": ["ba", "den", "for", "gal", "hol", "kar", "lin", "mer", "nor", "pel", "ras", "sen", "tor", "val", "wes", "zim"],
             "Cyrillic": ["ба", "вел", "гор", "дан", "зим", "кор", "лен", "мир", "нов", "пет", "рад", "сол", "тар", "фед", "хар", "шув"]}

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_GIVEN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_GIVEN += "|" + _GIVEN.upper()
#: Words after which a name stands, whether or not it is a common one.
CUES = ["[Nn]ame is", "[Nn]ame:", "Dear", "[Cc]ontact:", "[Rr]egards,", "[Ss]incerely,", "[Ss]igned:?", "I am called"]
#: Names that are words of their own: beside a title or given name they are replaced, alone they stay.
COMMON_WORDS = ["April", "August", "June", "March", "May", "Monday", "Sunday", "Will", "Rose", "Art", "Mark", "Grant"]
_CARD_GROUPS = [(4, 4, 4, 4), (4, 4, 4, 4, 3), (4, 6, 5), (4, 6, 4), (4, 4, 5), (4, 3, 3, 3), (6, 13), (8, 8)]
_GROUPED = [sign.join(rf"\d{{{n}}}" for n in groups) for sign in " -" for groups in sorted(_CARD_GROUPS, key=len, reverse=True)]
#: Digits in one piece, or in the groups printed on cards with one sign between them all.
_CARD = rf"(?=[3-6])(?:\d{{13,19}}|{'|'.join(_GROUPED)})"
_NAME = r"(?:\p{Lu}\p{Ll}{1,40}(?:-\p{Lu}\p{Ll}{1,40})?|\p{Lu}{2,40}(?:-\p{Lu}{2,40})?)(?!\p{L})"
_BEFORE_NAME = rf"(?<!\p{{L}})(?:{_GIVEN}) |(?<!\p{{L}})(?:{'|'.join(TITLES)})\.? "
#: After a cue both the given name and the surname count.
_AFTER_CUE = rf"(?<!\p{{L}})(?:{'|'.join(CUES)})[ \n](?:\p{{Lu}}\p{{Ll}}{{1,20}} )?"
PATTERNS = {
    # Up to the closing quote or white space: 16 characters or more, or 8 of which one is no letter.
    "secret": r"(?<=(?i:token|secret|password|api_key|apikey)[\"']? {0,2}[=:] {0,2}[\"']?)(?=[^\s\"']{16}|[^\s\"']{0,15}?[^\p{L}\s\"'][^\s\"'.,;:!?])"
              r"[^\s\"']{7,}[^\s\"'.,;:!?)\]}]",
    # Bounds on the labels and their number keep the matcher from recursing on texts like a.a.a.
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]{1,63}\.){1,10}\p{L}{2,63}",
    "ip": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "phone": r"(?<![\d+(])(?:\+\d{1,3}[ .-]?)?\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|(?<![\d+.-])(?<!\d )(?:\+\d{1,3}[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}(?! ?\d)"
             r"|(?<!\d)\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    # Other groupings count too, unless a number of a known form starts within them.
    "card": rf"(?<![\d.-])(?:{_CARD}(?![\d-])|[3-6](?:\d|[ -](?!{_CARD}(?!\d))\d){{12,18}}(?![\d-]))",
    "given": rf"(?<!\p{{L}})(?:{_GIVEN})(?= {_NAME})",
    "surname": rf"(?=\p{{Lu}})(?<={_BEFORE_NAME}|{_AFTER_CUE}){_NAME}",
}
ANY = "|".join(PATTERNS.values())
#: What a text must have for any of the patterns to match; quicker to look for.
HINT = rf"[@\d]|(?i:token|secret|password|api_?key)[\"']? {{0,2}}[=:]|(?<!\p{{L}})(?:{_GIVEN}|{'|'.join(TITLES + CUES)})\.?[ \n]\p{{Lu}}"


#: Setting that holds the secret key of a session's surrogates.
KEY_SETTING = "spark.pedalflow.surrogates.key"


def session_key(spark: SparkSession) -> str:
    """The key under which surrogates are drawn; without the setting a random one that lasts as long as the session."""
    if not spark.conf.get(KEY_SETTING, None):
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """``documents (text, ...)`` with surrogates in ``text``, and ``replaced``, how many values it had.

    All rows and other columns stay; a column called ``replaced`` is replaced.
    Null and empty texts, and texts without personal data, stay as they are.
    Numbers that fail a card's check digit are no cards. The same ``key`` gives
    the same surrogates for the same corpus; keep it secret.
    """
    columns = [c for c in documents.columns if c != "replaced"]
    found = F.when(F.col("text").rlike(HINT), F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
    marked = documents.select(*columns, F.coalesce(found, F.array().cast("array<string>")).alias("_found"))

    # Only texts with personal data are looked up and moved; all others pass where they are read.
    personal = written(marked.where("size(_found) > 0"), "personal")
    lists = written(personal.select("_found").distinct(), "mentions")
    mentions = lists.select("_found", F.posexplode("_found").alias("_place", "mention"))
    mentions = mentions.withColumn("kind", _kind(F.col("mention"))).withColumn("value", _value(F.col("mention"), F.col("kind")))
    values = mentions.where("kind is not null").select("kind", "value").distinct()
    mapped = mentions.join(_distinct_surrogates(values, key), ["kind", "value"], "left")
    new = F.coalesce(_formatted(F.col("mention"), F.col("kind"), F.col("surrogate")), F.col("mention"))
    changes = (mapped.groupBy("_found")
               .agg(F.sort_array(F.collect_list(F.struct("_place", new.alias("new")))).alias("_new"),
                    F.collect_set(F.when(F.col("kind").isin("given", "surname") & ~F.col("mention").isin(COMMON_WORDS), F.struct("mention", new.alias("new")))).alias("_names"),
                    F.count("kind").cast("int").alias("replaced")))
    # A longer name comes before one that it starts with.
    names = F.array_join(F.sort_array("_names.mention", asc=False), "|")
    changes = changes.withColumn("_bare", F.when(F.size("_names") > 0, F.concat(F.lit(r"(?<!\p{L})(?:"), names, F.lit(r")(?!\p{L})"))))

    joined = personal.join(written(changes, "changes"), "_found", "left")
    between = F.split("text", ANY, -1)
    bare = F.aggregate(between, F.lit(0), lambda n, part: n + F.regexp_count(part, F.col("_bare")))
    named = F.when(F.col("_bare").isNull(), between).otherwise(F.transform(between, _with_names))
    text = _joined(named, F.col("_new.new"))
    count = F.coalesce("replaced", F.lit(0)) + F.when(F.col("_bare").isNotNull(), bare).otherwise(0)
    replaced = joined.select(*(text.alias(c) if c == "text" else F.col(c) for c in columns), count.alias("replaced"))
    return marked.where("size(_found) = 0").select(*columns, F.lit(0).alias("replaced")).union(replaced)


def _joined(between: Column, new: Column) -> Column:
    """A text from its parts and what stands between them."""
    return F.array_join(F.flatten(F.zip_with(between, new, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")


def _with_names(part: Column) -> Column:
    """Part of a text with the surrogates of the names that the text has elsewhere."""
    found = F.regexp_extract_all(part, F.col("_bare"), F.lit(0))
    new = F.transform(found, lambda name: F.element_at(F.map_from_entries("_names"), name))
    return F.when(F.size(found) == 0, part).otherwise(_joined(F.split(part, F.col("_bare"), -1), new))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _card_digits(mention: Column) -> Column:
    """A card's number; three digits after a valid one of 16 are a code beside it."""
    digits = _digits(mention)
    beside = mention.rlike(r"^\d{4}(?:[ -]\d{4}){3}[ -]\d{3}$") & F.call_function("luhn_check", F.left(digits, F.lit(16)))
    return F.when(beside, F.left(digits, F.lit(16))).otherwise(digits)


def _kind(mention: Column) -> Column:
    """What a mention is; null if its check digit shows that it is nothing personal."""
    kind = F.when(mention.rlike(rf"^(?:{PATTERNS['email']})$"), "email")
    kind = kind.when(mention.rlike(rf"^(?:{_GIVEN})$"), "given").when(mention.rlike(rf"^{_NAME}$"), "surname")
    kind = kind.when(mention.rlike(rf"^{PATTERNS['ip']}$"), "ip").when(mention.rlike(rf"^(?:{PATTERNS['ssn']})$"), "ssn")
    kind = kind.when(mention.rlike(rf"^(?:{PATTERNS['phone']})$"), "phone")
    kind = kind.when(mention.rlike(rf"^{PATTERNS['card']}$"), F.when(F.call_function("luhn_check", _card_digits(mention)), "card"))
    return kind.otherwise("secret")


def _value(mention: Column, kind: Column) -> Column:
    """A mention without what its ways of writing differ in."""
    number = F.when(kind == "phone", F.right(_digits(mention), F.lit(10)))
    number = number.when(kind == "card", _card_digits(mention)).otherwise(_digits(mention))
    return (F.when(kind.isin("phone", "card", "ssn"), number).when(kind.isin("email", "secret"), F.lower(mention))
            .otherwise(F.initcap(mention)))


def _distinct_surrogates(values: DataFrame, key: str) -> DataFrame:
    """``(kind, value, surrogate)``, no two values of a kind with one surrogate and none with a value of the corpus."""
    table = written(values.withColumn("tries", F.lit(0)).withColumn("surrogate", _surrogate(key)), "surrogates")
    while True:
        free = table.where("kind <> 'given'")
        owners = free.groupBy("kind", "surrogate").agg(F.min(F.struct("tries", "value")).alias("owner"))
        shared = (free.join(owners, ["kind", "surrogate"]).where(F.col("value") != F.col("owner.value")).select("kind", "value"))
        real = free.join(values.withColumnRenamed("value", "surrogate"), ["kind", "surrogate"]).select("kind", "value")
        clashes = written(shared.union(real).distinct(), "clashes")
        if clashes.isEmpty():
            return table.select("kind", "value", "surrogate")
        again = table.join(clashes, ["kind", "value"]).withColumn("tries", F.col("tries") + 1)
        again = again.withColumn("surrogate", _surrogate(key)).select(table.columns)
        table = written(table.join(clashes, ["kind", "value"], "left_anti").select(table.columns).union(again), "surrogates")


def _surrogate(key: str) -> Column:
    """The surrogate of ``value`` for its ``kind`` at the given number of ``tries``."""
    value, kind, tries = F.col("value"), F.col("kind"), F.col("tries")
    noise = F.sha2(F.concat_ws("|", F.lit(key), kind, value, tries.cast("string")), 256)
    digits = F.translate(F.concat(noise, F.sha2(noise, 256)), "abcdef", "")

    def number(at: int, below: int) -> Column:
        return F.conv(F.substring(noise, at, 8), 16, 10).cast("long") % below

    card = F.concat(F.substring(value, 1, 1), F.substring(digits, F.lit(1), F.length(value) - 2))
    check = F.filter(F.array(*(F.lit(str(d)) for d in range(10))),
                     lambda d: F.call_function("luhn_check", F.concat(card, d)))
    email = F.concat(F.translate(F.substring(noise, 1, 10), "0123456789", "ghijklmnop"), F.lit("@"),
                     F.translate(F.substring(noise, 11, 6), "0123456789", "qrstuvwxyz"), F.lit(".example.org"))
    names = {}
    for group in GIVEN_NAMES.values():  # the key orders each list, and a name's surrogate is the next one
        order = sorted(group, key=lambda name: hashlib.sha256(f"{key}|{name}".encode()).digest())
        names |= dict(zip(order, order[1:] + order[:1]))
    given = F.element_at(F.create_map(*(F.lit(part) for pair in names.items() for part in pair)), value)

    def surname(script: str) -> Column:
        syllables = F.array(*map(F.lit, SYLLABLES[script]))
        chosen = F.transform(F.sequence(F.lit(1), F.least(tries + 3, F.lit(12))), lambda i: F.element_at(
            syllables, (F.conv(F.substring(noise, i * 4, F.lit(4)), 16, 10).cast("long") % len(SYLLABLES[script]) + 1).cast("int")))
        return F.initcap(F.array_join(chosen, ""))

    cyrillic = F.concat(surname("Cyrillic"), F.when(value.rlike("[ая]$"), "ова").otherwise("ов"))
    ip = F.concat_ws(".", *((number(1 + 8 * i, 254) + 1).cast("string") for i in range(4)))
    return (F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "given", given)
            .when(kind == "card", F.concat(card, check[0])).when(kind.isin("phone", "ssn"), F.substring(digits, F.lit(1), F.length(value)))
            .when(kind == "surname", F.when(value.rlike(r"\p{IsCyrillic}"), cyrillic).otherwise(surname("Latin")))
            .otherwise(F.substring(F.repeat(F.concat(noise, F.sha2(noise, 256)), F.ceil(F.length(value) / 128).cast("int")), F.lit(1), F.length(value))))


def _formatted(mention: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate written as the mention was: in capitals, or with its punctuation and leading country code."""
    shift = F.when(kind == "card", 0).otherwise(F.length(surrogate) - F.length(_digits(mention)))
    signs = F.transform(F.split(mention, ""), lambda sign, at: F.when(
        sign.rlike(r"^\d$") & (_seen(mention, at) + shift).between(1, F.length(surrogate)), F.substring(surrogate, _seen(mention, at) + shift, F.lit(1))).otherwise(sign))
    capitals = (mention == F.upper(mention)) & (mention != F.lower(mention))
    return (F.when(kind.isin("phone", "card", "ssn"), F.array_join(signs, ""))
            .when(capitals, F.upper(surrogate)).otherwise(surrogate))


def _seen(mention: Column, at: Column) -> Column:
    """How many digits the mention has up to a place."""
    return F.length(_digits(F.substring(mention, F.lit(1), at + 1)))
