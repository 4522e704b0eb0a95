"""Replace personal data by keyed surrogates of the same kind.

A surrogate looks like what it stands for: a phone number keeps its
punctuation, a card number its length, a network address its
range, a name its gender and script.  The same value always gets the same
surrogate under one key, in every document, so texts still refer to the same
person; and two values never get the same one, because replacements are
permutations or long hashes.

Names are found after a title: all capitalised words that follow it, given
names and surnames alike, and the same words elsewhere in the text.  Names that
never follow a title are not found.  Phone numbers
are found with a country code or a leading zero in any grouping, and without
them in the usual groupings or as ten digits of a North American number.

Numbers and names are permuted within their format, and mail addresses, access
keys and secrets replaced by at least 60 bits of a keyed hash.  ``colliding_surrogates``
checks a corpus for two values with one surrogate.  All of this is written with
Spark's own functions; nothing is looked up or shuffled, and no table of values
exists that could leak.
"""

from __future__ import annotations

import hashlib
import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelytics.llm.permutation import shuffled
from carelytics.llm.storage import documents

# Given names by gender and script; the surrogate comes from the same list.
# Other names get other letters.
NAMES = {
    "female_latin": ["Anna", "Clara", "Elena", "Emma", "Ines", "Julia", "Laura", "Lucia", "Maria", "Marie", "Nina",
                     "Olivia", "Paula", "Sarah", "Sofia", "Sophie"],
    "male_latin": ["Adam", "Carlos", "Daniel", "David", "Felix", "Hugo", "Jakob", "James", "John", "Jorge", "Lucas",
                   "Martin", "Oliver", "Paul", "Peter", "Thomas"],
    "female_cyrillic": ["Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Татьяна"],
    "male_cyrillic": ["Алексей", "Борис", "Виктор", "Дмитрий", "Иван", "Михаил", "Николай", "Сергей"],
}
TITLES = ("Mrs|Mr|Ms|Miss|Sir|Dr|Doctor|Prof|Professor|Herrn?|Frau|[Mm]adame|Mme|Mlle|[Mm]onsieur|M(?=[.])|"
          "[Ss]eñor(?:ita|a)?|Srta|Sra|Sr|[Гг]осподин(?:а|у|ом|е)?|[Гг]оспож(?:а|и|е|у|ой)")
TITLE_INITIALS = "DFHMPSmsГг"  # of all titles above
TITLE = rf"(?:(?:{TITLES})\.?[ \u00a0])"
PARTICLES = "(?:(?:von|van|der|den|dem|de|del|della|la|las|los|le|di|da|dos|du|zu|zur|y|bin|al|el)[ \u00a0])"
COUNTRY_CODES = "1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3}"
# Letters that may stand for each other in names; a name keeps its script and its vowels' places.
VOWELS = ["aeiouy", "áàâäãåéèêëíìîïóòôöõøúùûüý", "аеёиоуыэюя", "αεηιουω", "άέήίόύώ"]
LETTERS = [*VOWELS, "bcdfghjklmnpqrstvwxz", "çćčďğłńñňřśşšťźżž", "бвгджзйклмнпрстфхцчшщ", "βγδζθκλμνξπρστφχψ"]
KEY_SETTING = "carelytics.surrogates.key"

BETWEEN_WORDS = r"(?<=\P{L})|(?=\P{L})"

# Kinds of personal data.  A text is searched for all of them at once, in this order.
# Most first look at the next characters, which rules out nearly every place in a text at once.
_WORD = rf"(?!{TITLE})\p{{Lu}}\p{{L}}{{0,40}}+(?:['’-]\p{{Lu}}\p{{L}}{{0,40}}+){{0,4}}+(?![\p{{L}}@])"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_PHONES = [
    r"\+[0-9](?:[ \u00a0./()-]{0,3}[0-9]){6,14}",  # with a country code
    # with a leading zero, unless it is a date
    r"(?![0-9]{2}[./-][0-9]{2}[./-][0-9]{4}(?![0-9]))\(?0[0-9](?:[ \u00a0./()-]{0,2}[0-9]){7,13}",
    r"(?:\([0-9]{2,4}\)[ .-]?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-]?[0-9]{3,4}",
    r"(?:8[ -]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ -])[0-9]{3}[ -][0-9]{2}[ -][0-9]{2}",
    r"[0-9]{3}(?:(?: [0-9]{2}){3}|(?:-[0-9]{2}){3})",
    r"1?[2-9][0-9]{2}[2-9][0-9]{6}",
    r"[0-9]{3}-[0-9]{2}-[0-9]{4}",  # a social security number
]
_HEX = "[0-9a-fA-F]{1,4}"
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "account": r"(?=[A-Z]{2}[0-9])(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
    "access_key": r"(?<![0-9A-Za-z])(?:AKIA|ASIA)[0-9A-Z]{16}(?![0-9A-Za-z])",
    "secret": r"(?<![0-9A-Za-z])[0-9a-fA-F]{32,}+(?![0-9A-Za-z])",
    "ip6": rf"(?={_HEX}:)(?<![0-9A-Za-z:])(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})(?![0-9A-Za-z:])",
    "ip": rf"(?=[0-9])(?<![0-9.])(?:{_OCTET}\.){{3}}{_OCTET}(?![0-9]|\.[0-9])",
    "card": r"(?=[0-9])(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![0-9])",
    "phone": rf"(?=[+(0-9])(?<![0-9\p{{L}}])(?<![0-9][.,])(?:{'|'.join(f'{x}(?![0-9])' for x in _PHONES)})",
    "name": rf"(?=[{TITLE_INITIALS}])(?<!\p{{L}}){TITLE}{{1,4}}{PARTICLES}{{0,3}}{_WORD}(?:[ \u00a0]{PARTICLES}{{0,3}}{_WORD}){{0,7}}",
}

# Within a word only digits can begin any of them, so other places there are passed over.
PERSONAL_DATA = rf"(?:(?<![A-Za-z])|(?=[0-9]))(?:{'|'.join(PATTERNS.values())})"


def _keyed(key: str, *parts: str) -> int:
    """A number that only the key's holder can tell from the parts."""
    return int.from_bytes(hashlib.sha256("|".join([key, *parts]).encode()).digest()[:8], "big")


def _draw(key: str, *parts: Column) -> Column:
    """A long that only the key's holder can tell from the parts."""
    drawn = F.sha2(F.concat_ws("|", F.lit(key), *[x.cast("string") for x in parts]), 256)
    return F.conv(F.left(drawn, F.lit(15)), 16, 10).cast("long")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _other_digits(value: Column, key: str) -> Column:
    """The value with its digits permuted, everything else in place.

    Up to 18 digits are read as a number, which is permuted among those with as
    many digits.  Digits before the last 18 stay.
    """
    digits = _digits(value)
    tail = F.right(digits, F.lit(18))
    size = F.element_at(F.array(*[F.lit(10**n).cast("long") for n in range(19)]), F.length(tail) + 1)
    image = F.lpad(shuffled(tail.cast("long"), size, lambda *x: _draw(key, F.length(tail), *x)).cast("string"), F.length(tail), F.lit("0"))
    place = lambda i: F.length(_digits(F.substring(value, F.lit(1), i + 1)))
    return _once(F.concat(F.left(digits, F.length(digits) - F.length(tail)), image), lambda new: F.array_join(F.transform(
        F.split(value, ""), lambda c, i: F.when(c.rlike("^[0-9]$"), F.substring(new, place(i), F.lit(1))).otherwise(c)), ""))


def _other_address(value: Column, key: str) -> Column:
    """Another network address; all 2**32 are permuted."""
    part = F.split(value, "[.]")
    number = sum((part[i].cast("long") * F.lit(256 ** (3 - i)) for i in range(1, 4)), part[0].cast("long") * F.lit(256**3))
    return _once(shuffled(number, F.lit(2**32), lambda *x: _draw(key, F.lit("net"), *x)), lambda image: F.concat_ws(
        ".", *[(F.shiftright(image, 8 * i) % 256).cast("string") for i in (3, 2, 1, 0)]))


def _same_form(value: Column, hashed: Column, after: int) -> Column:
    """Digits for digits and letters for letters from a hash, but for the first characters."""
    def other(c: Column, i: Column) -> Column:
        drawn = F.conv(F.substring(hashed, 2 * (i % 32) + 1, F.lit(2)), 16, 10).cast("int")
        return (F.when((i < after) | c.isin(" ", ":"), c).when(c.rlike("[0-9]"), (drawn % 10).cast("string"))
                .when(c.rlike("[a-f]"), F.substring(F.lit("abcdef"), drawn % 6 + 1, F.lit(1)))
                .when(c.rlike("[g-z]"), c).otherwise(F.char(drawn % 6 + F.when(value.contains(":"), 65).otherwise(65 + drawn % 20))))
    return F.array_join(F.transform(F.split(value, ""), other), "")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out, and planned, a single time."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _other_letters(word: Column, key: str) -> Column:
    """The word with each letter moved on among those of its kind.

    How far depends on the key and all letters after it, so no two words meet.
    A vowel at the end stays, since it often tells the gender.
    """
    size = F.length(word)

    def other(c: Column, i: Column) -> Column:
        rest = F.concat_ws("|", F.lit(key), size.cast("string"), F.lower(F.substring(word, i + 2, size)))
        turn = F.conv(F.left(F.sha2(rest, 256), F.lit(12)), 16, 10).cast("long")
        kinds = F.array(*[F.lit(x) for x in [*LETTERS, *map(str.upper, LETTERS)]])
        vowel = F.lower(c).isin([*"".join(VOWELS)])

        def moved(alike: Column) -> Column:
            place = (F.position(c, alike) + turn % (F.length(alike) - 1)) % F.length(alike) + 1
            return F.substring(alike, place.cast("int"), F.lit(1))

        found = _once(F.get(F.filter(kinds, lambda x: x.contains(c)), F.lit(0)), moved)
        return F.when(vowel & (i == size - 1) & (i > 0), c).otherwise(F.coalesce(found, c))

    return F.array_join(F.transform(F.split(word, ""), other), "")


def _other_name(value: Column, key: str) -> Column:
    """The same titles, then another name of the same gender and script."""
    title = F.regexp_extract(value, f"^{TITLE}+", 0)
    words = F.split(F.substring(value, F.length(title) + 1, F.length(value)), BETWEEN_WORDS)
    return F.concat(title, F.array_join(F.transform(words, lambda word: _other_word(word, key)), ""))


def _other_word(word: Column, key: str) -> Column:
    """Another word for one that is part of a name.

    A listed given name becomes the one some places further in its list, any
    other name a word of the same form.  Words in lower case stay.
    """
    every = [n for names in NAMES.values() for n in names]
    new = _once(_other_letters(word, key), lambda x: F.when(x.isin(every), _other_letters(x, key)).otherwise(x))
    out = F.when(word.rlike(r"^\p{Lu}"), new).otherwise(word)
    for kind, names in NAMES.items():
        turn = 1 + _keyed(key, kind) % (len(names) - 1)
        listed = F.array(*[F.lit(n) for n in names])
        out = F.when(F.array_contains(listed, word), F.element_at(
            listed, ((F.array_position(listed, word) - 1 + turn) % len(names) + 1).cast("int"))).otherwise(out)
    return out


def _later_mentions(text: Column, found: Column, key: str) -> Column:
    """Text between the values found, with other words for those of the names among them."""
    names = F.filter(found, lambda x: x.rlike(f"^{TITLE}"))
    words = F.array_distinct(F.flatten(F.transform(names, lambda x: F.filter(
        F.split(F.regexp_replace(x, f"^{TITLE}+", ""), BETWEEN_WORDS), lambda w: w.rlike(r"^\p{Lu}\p{L}+")))))
    # every word gets its surrogate once, however often it comes
    pairs = F.transform(words, lambda w: F.struct(w.alias("old"), _other_word(w, key).alias("new")))
    replaced = _once(F.map_from_entries(pairs), lambda new: F.transform(text, lambda part: F.array_join(F.transform(
        F.split(part, BETWEEN_WORDS), lambda w: F.coalesce(new[w], w)), "")))
    return F.when(F.size(words) > 0, replaced).otherwise(text)


def surrogate(value: Column, key: str) -> Column:
    """What stands for one detected value."""
    hashed = F.sha2(F.concat(F.lit(key + "|"), F.lower(value)), 256)
    secret = F.left(F.repeat(F.concat(hashed, F.sha2(hashed, 256)), F.ceil(F.length(value) / 128).cast("int")), F.length(value))
    country = F.regexp_extract(value, f"^[+](?:{COUNTRY_CODES})", 0)
    return (F.when(value.contains("@"), F.concat(
                F.translate(F.left(hashed, F.lit(20)), "0123456789", "ghijklmnop"), F.lit("@example.org")))
            .when(value.rlike("^(?:AKIA|ASIA)"), _same_form(value, hashed, 4))
            .when(value.contains(":"), _same_form(value, hashed, 0))
            .when(value.rlike("^[A-Z]{2}[0-9]{2} ?[0-9A-Z]"), F.concat(F.left(value, F.lit(2)), _other_digits(F.substring(value, F.lit(3), F.length(value)), key)))
            .when(value.rlike("^[0-9a-fA-F]{32,}$"), F.when(value == F.upper(value), F.upper(secret)).otherwise(secret))
            .when(value.rlike(rf"^({_OCTET}\.){{3}}{_OCTET}$"), _other_address(value, key))
            .when(value.rlike("^[^0-9]+$"), _other_name(value, key))
            .otherwise(F.concat(country, _other_digits(F.substring(value, F.length(country) + 1, F.length(value)), key))))


def _found(text: str) -> Column:
    return F.regexp_extract_all(F.col(text), F.lit(PERSONAL_DATA), F.lit(0))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """The same rows, with surrogates for the personal data in ``text``.

    A null text stays null.  All other columns are kept as they are, and
    repeated rows stay equal.
    """
    rest = F.split("text", PERSONAL_DATA, -1)
    stand_in = F.concat(F.transform(_found("text"), lambda x: surrogate(x, key)), F.array(F.lit("")))
    replaced = F.array_join(F.zip_with(_later_mentions(rest, _found("text"), key), stand_in, lambda a, b: F.concat(a, b)), "")
    return docs.withColumn("text", F.when(F.size(_found("text")) > 0, replaced).otherwise(F.col("text")))


def colliding_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """Surrogates that stand for more than one value in these documents."""
    values = docs.select(F.explode(_found("text")).alias("value")).select(F.lower("value").alias("value")).distinct()
    return values.groupBy(surrogate(F.col("value"), key).alias("surrogate")).count().where("count > 1")


def surrogate_key(spark: SparkSession) -> str:
    """The secret that the session setting carelytics.surrogates.key holds.

    Without one, a new secret is drawn, so that surrogates agree within one run
    only and nobody can repeat them.
    """
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with surrogates, and how many values were replaced."""
    docs = documents(spark, folder).select("doc_id", "text", F.coalesce(F.size(_found("text")), F.lit(0)).alias("n_replaced"))
    return replace_personal_data(docs, surrogate_key(spark))
