"""Private data replaced by keyed surrogates of the same kind.

E-mail addresses, phone numbers, IP addresses, card numbers, social security numbers and names after
a title get a stand-in of the same form: separators, letter case, script, country code, card-number
checksum and the title's gender stay. Names found after a title are also replaced where the same
document mentions them without one. Groups of digits count as a phone number only if their form or a word before them
says so. Names that never follow a title are not looked for. Equal values have equal stand-ins, so a person keeps one across all
documents. Stand-ins are checked over the whole corpus: no two
different values share one, and none equals a value that really occurs.

Everything is built from SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.sources.sinks import stage_table

#: Titles that announce a name, by gender.
FEMALE = "Mrs|Ms|Miss|Mme|Madame|Mlle|Frau|Señora|Sra|Signora|г-жа|Госпожа|госпожа|Κυρία|κυρία"
MALE = "Mr|Monsieur|Herr|Herrn|Señor|Sr|Signor|г-н|Господин|господин|Κύριος|κύριος"
ANY = "Dr|Prof|Professor"
TITLE = f"(?:{FEMALE}|{MALE}|{ANY})"
TITLES = rf"(?:{TITLE}\.? )++"
#: A capitalised word without the English genitive's ending.
#: Offices that a title may announce instead of a name, in their forms for women too.
OFFICES = (
    "President|Vice-President|Chairman|Chairwoman|Chair|Speaker|Minister|Commissioner|Rapporteur|Secretary|Ambassador|Justice|Judge|"
    "Präsident|Vizepräsident|Vorsitzende[rn]?|Kommissar|Bundeskanzler|Kanzler|Berichterstatter|Kollege|Kollegin|Abgeordnete[rn]?|Doktor|"
    "Président|Présidente|Commissaire|Ministre|Presidente|Presidenta|Comisari[oa]|Ministr[oa]|Ponente"
)
WORD = rf"(?!(?:{OFFICES})(?:in|en)?(?!\p{{L}}))" r"\p{Lu}(?:[\p{L}-]|['’](?!s(?!\p{L})))+"
NAME = rf"(?<![\p{{L}}\p{{N}}]){TITLES}{WORD}(?: {WORD}){{0,2}}"

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+"
OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IP = rf"(?<![0-9.]){OCTET}(?:\.{OCTET}){{3}}(?![0-9]|\.[0-9])"
#: Phone numbers by how they are grouped: (017) 555-7713; 6 12 34 56 78; 612 345 678 and 612 34 56 78
#: and 91 123 45 67; area codes before 6 to 8 digits, as in 30 123456, 171 123 45 67 or 30 1234-0.
NORTH = r"[2-9][0-9]{2}(?:-[0-9]{3}-|\.[0-9]{3}\.)[0-9]{4}"
AREA = r"[0-9]{2,4}[ .-][0-9]{3,4}[ .-]?[0-9]{4}"
PAIRS = r"[1-9](?:[ .-][0-9]{2}){4}"
TRIPLES = r"(?:[0-9]{3}(?:[ .-][0-9]{3}){2}|[0-9]{3}(?:[ .-][0-9]{2}){3}|[0-9]{2}[ .-][0-9]{3}(?:[ .-][0-9]{2}){2})"
LOCAL = r"(?:[0-9]{6,8}(?:-[0-9]{1,4})?|[0-9]{4,5}-[0-9]{1,4}|[0-9]{2}(?:[ -][0-9]{2}){2,3}|[0-9]{3}(?:[ -][0-9]{2}){2}|[0-9]{3,4}[ -][0-9]{3,4})"
APART = r"(?: ?[/-] ?|[ .])"
#: With a country code, and within a country: after a leading 0, with the area in brackets, or with dashes.
ABROAD = rf"(?:\+|00)[1-9][0-9]{{0,2}}[ .-]?(?:\(0\) ?)?(?:{PAIRS}|{TRIPLES}|(?:\([1-9][0-9]{{1,4}}\) ?|[1-9][0-9]{{1,4}}{APART}){LOCAL}|[0-9]{{7,12}})"
FULL = rf"\+[0-9]{{1,3}}[ .-]?(?:\([0-9]{{2,4}}\)[ .-]?[0-9]{{3,4}}[ .-]?[0-9]{{4}}|{AREA})"
AT_HOME = rf"0{PAIRS}|\([0-9]{{2,4}}\)[ .-]?[0-9]{{3,4}}[ .-]?[0-9]{{4}}|{NORTH}|(?:\(0[1-9][0-9]{{1,4}}\) ?|0[1-9][0-9]{{1,4}}{APART}){LOCAL}|0[1-9][0-9]{{8,10}}"
#: Any other groups of digits are a phone number only after a word that says so.
SAYS_SO = r"(?<=(?:[Tt][eé]l|TEL|[Ff]ax|FAX|[Pp]hone|[Tt]elefon|[Tt]el[eé]fono|[Tt][eé]l[eé]phone|[Mm]obile?|[Mm][oó]vil|[Hh]andy|[Cc]all|[Nn]umber|[Tt]ext|[Тт]ел|[Тт]елефон|[Ττ]ηλ)[.:]{0,2} {0,2})"
ANNOUNCED = rf"(?=[0-9]){SAYS_SO}(?:{TRIPLES}|{AREA})"
PHONE = rf"(?<![\p{{L}}0-9+])(?:{FULL}|{ABROAD}|{AT_HOME}|{ANNOUNCED})(?![0-9])|\+[0-9]{{9,15}}(?![0-9])"
CARD = r"(?<![\p{L}0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![\p{L}0-9])"
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
PRIVATE = "|".join(f"(?:{p})" for p in (EMAIL, IP, CARD, SOCIAL, PHONE, NAME))
#: What every text with a private value has: a digit, an at sign, or a title before a capital. It is
#: found much faster.
INITIALS = "".join(sorted({t[0] for t in f"{FEMALE}|{MALE}|{ANY}".split("|")}))
HINT = rf"[0-9@]|(?=[{INITIALS}])(?<![\p{{L}}\p{{N}}]){TITLE}\.? \p{{Lu}}"

#: What stands before or after a word that is no person's name there: articles and prepositions of time and
#: place, and numbers. So 3 May, in May and May 2016 stay when the text also has a Mrs May.
NO_NAME_AFTER = (
    r"(?<!(?<!\p{L})(?:[Tt]he|[Ii]n|[Ss]ince|[Uu]ntil|[Dd]uring|[Dd](?:er|ie|as|em|en|es)|[Ee]in|[Ee]ine[mnrs]?|[Ii]m|[Aa]m|[Ss]eit|"
    r"[Ll]es?|[Ll]a|[Uu]ne?|[Ee]n|[Aa]u|[Dd]u|[Ee]l|[Ll]os|[Ll]as|[Uu]na?|[Dd]el|[Aa]l) )(?<![0-9]\.? )"
)
NO_NAME_BEFORE = r"(?! [0-9])"

#: Syllables and endings of invented names, by script: consonants, vowels, female, male and open ending.
SCRIPTS = {
    "latin": ("bdfgklmnprstvz", "aeiou", "a", "o", "en"),
    "cyrillic": ("бвгдзклмнпрстф", "аеиоу", "а", "ин", "ко"),
    "greek": ("βγδζθκλμνπρσφχ", "αειου", "α", "ος", "ι"),
}
#: Rounds of new stand-ins for values whose earlier ones were taken.
MOST_ROUNDS = 50


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _kind(found: Column) -> Column:
    return (
        F.when(found.contains("@"), "email").when(found.rlike(rf"^{IP}$"), "ip").when(found.rlike(r"^\p{L}"), "name")
        .when(found.rlike(rf"^{SOCIAL}$"), "social").when(found.rlike(rf"^{CARD}$"), "card").otherwise("phone")
    )


def _country(phone: Column) -> Column:
    """The digits of a phone number that stay: those of a country code set apart, with the (0) after it,
    else the first one."""
    code = _digits(F.regexp_extract(phone, r"^(?:\+|00)[0-9]{1,3}(?:[ .-]?\(0\)|(?=[ .(-]))", 0))
    return F.coalesce(F.nullif(code, F.lit("")), F.substring(_digits(phone), 1, 1))


def _value(found: Column, kind: Column) -> Column:
    """A found string without its format, the same for every way to write it. A colon ends the part
    that stays."""
    digits = _digits(found)
    kept = F.when(kind == "phone", _country(found)).when(kind == "card", F.substring(digits, 1, 1)).otherwise("")
    rest = F.substring(digits, F.length(kept) + 1, F.lit(64))
    return F.when(kind.isin("email", "ip"), F.lower(found)).otherwise(F.concat(kept, F.lit(":"), rest))


def _titles(name: Column) -> Column:
    return F.regexp_extract(name, f"^{TITLES}", 0)


def _words(name: Column) -> Column:
    """The words of a name as written, without its titles."""
    return F.split(F.substring(name, F.length(_titles(name)) + 1, F.length(name)), " ")


def _name_atoms(name: Column) -> Column:
    """The words of a titled name: kind, lower-case value and the word as written."""
    gender = F.when(name.rlike(rf"^(?:{FEMALE})\b"), "female").when(name.rlike(rf"^(?:{MALE})\b"), "male").otherwise("open")

    def part(word: Column, i: Column, words: Column) -> Column:
        script = F.when(word.rlike(r"\p{IsCyrillic}"), "cyrillic").when(word.rlike(r"\p{IsGreek}"), "greek").otherwise("latin")
        role = F.when(i == F.size(words) - 1, "surname").otherwise(gender)
        return F.struct(F.concat_ws("-", script, role).alias("kind"), F.lower(word).alias("value"), word.alias("word"))

    return _let(_words(name), lambda words: F.transform(words, lambda word, i: part(word, i, words)))


def has_private(text: Column) -> Column:
    return F.when(text.rlike(HINT), text.rlike(PRIVATE)).otherwise(False)


def atoms(text: Column) -> Column:
    """The private values in a text, each name word by itself and as written."""

    def of(found: Column, kind: Column) -> Column:
        other = F.struct(kind.alias("kind"), _value(found, kind).alias("value"), F.lit(None).cast("string").alias("word"))
        return F.when(kind == "name", _name_atoms(found)).otherwise(F.array(other))

    found = F.regexp_extract_all(text, F.lit(PRIVATE), F.lit(0))
    return F.array_distinct(F.flatten(F.transform(found, lambda e: _let(_kind(e), lambda kind: of(e, kind)))))


def _number(draw: Column, start: int, length: int) -> Column:
    """Some hexadecimal digits of ``draw`` as an integer."""
    return F.conv(F.substring(draw, start, length), 16, 10).cast("int")


def _invent(draw: Column, consonants: Column, vowels: Column, letters: Column) -> Column:
    """An invented word of so many letters, up to 20."""

    def letter(i: Column) -> Column:
        choices = F.when(i % 2 == 0, consonants).otherwise(vowels)
        at = F.conv(F.substring(draw, 2 * i + 1, F.lit(2)), 16, 10).cast("int") % F.length(choices)
        return F.substring(choices, at + 1, F.lit(1))

    return F.array_join(F.transform(F.sequence(F.lit(0), letters - 1), letter), "")


def _by_script(kind: Column, part: int) -> Column:
    """The letters or ending that a name's script has for ``part`` of ``SCRIPTS``."""
    out = F.lit(SCRIPTS["latin"][part])
    for script in ("cyrillic", "greek"):
        out = F.when(kind.startswith(script), SCRIPTS[script][part]).otherwise(out)
    return out


def _luhn(digits: Column) -> Column:
    """The Luhn sum of a digit string modulo 10: 0 for a valid card number."""

    def worth(c: Column, i: Column) -> Column:
        d = c.cast("int")
        return F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    each = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda c: c != ""), worth)
    return F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10


def surrogate(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """The stand-in of a value, without format; another one for every ``attempt``."""
    draw = F.sha2(F.concat_ws("|", F.lit(key), kind, value, attempt.cast("string")), 256)
    return _let(draw, lambda d: _stand_in(kind, value, attempt, d, key))


def _stand_in(kind: Column, value: Column, attempt: Column, draw: Column, key: str) -> Column:
    kept, rest = F.substring_index(value, ":", 1), F.substring_index(value, ":", -1)
    numbers = F.concat(*[F.right(F.lpad(F.conv(F.substring(draw, i, 15), 16, 10), 19, "0"), F.lit(16)) for i in (1, 16, 31)])
    fresh = F.concat(kept, F.lit(":"), F.substring(numbers, F.lit(1), F.length(rest)))

    def card(body: Column) -> Column:  # a valid checksum stays valid, another one stays wrong
        wrong = F.when(_luhn(F.concat(kept, rest)) == 0, 0).otherwise(1 + _number(draw, 60, 2) % 9)
        last = (10 - _luhn(F.concat(body, F.lit("0"))) + wrong) % 10
        return F.concat(kept, F.lit(":"), F.substring(body, 2, 64), last.cast("string"))

    body = F.concat(kept, F.substring(numbers, F.lit(1), F.length(rest) - 1))
    ip = F.concat_ws(".", *[(1 + _number(draw, i, 6) % 254).cast("string") for i in (1, 7, 13, 19)])
    latin = F.lit(SCRIPTS["latin"][0]), F.lit(SCRIPTS["latin"][1])
    host = _let(F.sha2(F.concat_ws("|", F.lit(key), F.substring_index(value, "@", -1)), 256), lambda h: _invent(h, *latin, F.lit(8)))
    email = F.concat(
        _invent(draw, *latin, F.lit(8)), F.lit("."), F.right(numbers, F.lit(4)), F.lit("@"), host,
        F.lit("."), F.substring_index(value, ".", -1),
    )
    ending = F.when(kind.endswith("-female"), _by_script(kind, 2)).when(kind.endswith("-male"), _by_script(kind, 3)).otherwise(_by_script(kind, 4))
    letters = F.when(attempt == 0, 7).otherwise(11)
    name = F.concat(_invent(draw, _by_script(kind, 0), _by_script(kind, 1), letters), ending)
    return (
        F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "card", _let(body, card))
        .when(kind.contains("-"), name).otherwise(fresh)
    )


def _dress(written: Column, digits: Column) -> Column:
    """``written`` with its digits replaced by ``digits`` in order."""

    def put(done: Column, c: Column) -> Column:
        is_digit = c.rlike("^[0-9]$")
        return F.struct(
            F.concat(done.text, F.when(is_digit, F.substring(digits, done.at, F.lit(1))).otherwise(c)).alias("text"),
            (done.at + is_digit.cast("int")).alias("at"),
        )

    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("at"))
    return F.aggregate(F.split(written, ""), start, put, lambda done: done.text)


def _private_or_named(known: Column) -> Column:
    """The pattern of private values, and of the names that ``known`` has for a document."""
    names = F.transform(F.filter(F.map_keys(known), lambda k: k.startswith("name|")), lambda k: F.substring(k, 6, 1 << 30))
    longest_first = F.array_join(F.reverse(F.array_sort(names)), "|")
    bare = F.concat(F.lit(rf"{PRIVATE}|(?<![\p{{L}}\p{{N}}]){NO_NAME_AFTER}(?:"), longest_first, F.lit(rf")(?![\p{{L}}\p{{N}}]){NO_NAME_BEFORE}"))
    return F.when(F.size(names) > 0, bare).otherwise(PRIVATE)


def _replacement(found: Column, known: Column, key: str) -> Column:
    """What to write instead of a found string. ``known`` has the kind and attempt of the document's
    names, and of other values not at their first attempt."""

    def word(w: Column) -> Column:
        capitals = (F.upper(w) == w) & (F.length(w) > 1)
        new = _let(F.try_element_at(known, F.concat(F.lit("name|"), w)), lambda n: surrogate(n.kind, F.lower(w), n.attempt, key))
        return _let(new, lambda new: F.when(capitals, F.upper(new)).otherwise(F.initcap(new)))

    def other(kind: Column, value: Column) -> Column:
        attempt = F.coalesce(F.try_element_at(known, F.concat_ws("|", kind, value)).attempt, F.lit(0))
        return surrogate(kind, value, attempt, key)

    def of(kind: Column) -> Column:
        new = _let(_value(found, kind), lambda value: other(kind, value))
        name = F.concat(_titles(found), F.array_join(F.transform(_words(found), word), " "))
        written = F.when(kind.isin("email", "ip"), new).otherwise(_dress(found, F.regexp_replace(new, ":", "")))
        return F.when(kind == "name", name).otherwise(written)

    return _let(_kind(found), of)


def settle(values: DataFrame, key: str, propose=surrogate) -> DataFrame:
    """(kind, value, attempt) of the values of ``values`` (kind, value; distinct) whose first stand-in
    is taken: by a smaller value, or because it really occurs. Each round proposes another for those
    still without one; ``propose`` is the function of kind, value, attempt and key that does it."""
    real = values.select("kind", F.col("value").alias("stand_in"), F.lit(0).alias("order"), F.lit("").alias("value"), F.lit(-1).alias("attempt"))
    settled, open_ = real, values.select("kind", "value", F.lit(0).alias("attempt"))
    moved = None
    for attempt in range(MOST_ROUNDS):
        offered = open_.select("kind", propose(F.col("kind"), F.col("value"), F.lit(attempt), key).alias("stand_in"), F.lit(1).alias("order"), "value", F.lit(attempt).alias("attempt"))
        rows = settled.unionByName(offered)
        first = rows.groupBy("kind", "stand_in").agg(F.min(F.struct("order", "value")).alias("first"))
        judged = stage_table(
            offered.join(first, ["kind", "stand_in"]).withColumn("wins", (F.col("first.order") == 1) & (F.col("first.value") == F.col("value"))).drop("first"),
            "stand-ins",
        )
        won = judged.where("wins").drop("wins")
        if attempt:
            moved = won if moved is None else moved.unionByName(won)
        open_ = judged.where(~F.col("wins")).select("kind", "value")
        if open_.isEmpty():
            return (won.limit(0) if moved is None else moved).select("kind", "value", "attempt")
        settled = settled.unionByName(won.withColumn("order", F.lit(0)))
    raise ValueError("no free stand-ins left: too many values of one form")


def replace_private(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every private value in ``text`` replaced; all other columns and characters stay.

    Texts that are NULL, empty or without private values stay as they are. ``key`` is the secret that
    makes the stand-ins: another key gives others.
    """
    text = F.col("text").cast("string")
    found = docs.where(has_private(text)).select(F.xxhash64(text).alias("text_key"), F.explode(atoms(text)).alias("atom")).select("text_key", "atom.*")
    found = stage_table(found, "private-values")
    # a word has one kind, however it is titled: the alphabet puts genders first, then open and surname
    names = found.where("word IS NOT NULL").groupBy("value").agg(F.min("kind").alias("kind")).select("kind", "value")
    others = found.where("word IS NULL").select("text_key", "kind", "value")
    moved = settle(others.select("kind", "value").distinct().unionByName(names), key)
    settled = names.join(moved, ["kind", "value"], "left").select("value", "kind", F.coalesce("attempt", F.lit(0)).alias("attempt"))
    written = F.explode(F.array_distinct(F.array("word", F.initcap("word"))))  # SMITH may be Smith later on
    named = found.where("word IS NOT NULL").select("text_key", "value", written.alias("word")).join(settled, "value")
    entries = named.select("text_key", F.concat(F.lit("name|"), "word").alias("key"), "kind", "attempt").unionByName(
        others.join(moved, ["kind", "value"]).select("text_key", F.concat_ws("|", "kind", "value").alias("key"), "kind", "attempt")
    )
    pair = F.struct("key", F.struct("kind", "attempt"))
    changes = stage_table(entries.groupBy("text_key").agg(F.map_from_entries(F.collect_set(pair)).alias("known")), "known-values")
    # texts without private values, most of a corpus, pass by the join
    private = has_private(text)
    whole = docs.where(private).select(F.struct("*").alias("doc")).withColumn("text_key", F.xxhash64(F.col("doc.text").cast("string")))
    written = F.col("doc.text").cast("string")
    pattern = _private_or_named(F.col("known"))
    instead = F.transform(F.regexp_extract_all(written, pattern, F.lit(0)), lambda e: _replacement(e, F.col("known"), key))
    new = F.array_join(F.zip_with(F.split(written, pattern, -1), instead, lambda g, s: F.concat(g, F.coalesce(s, F.lit("")))), "")
    columns = [new.alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns]
    others = docs.where(~private).withColumn("text", text)
    return whole.join(changes, "text_key", "left").select(*columns).unionAll(others)
