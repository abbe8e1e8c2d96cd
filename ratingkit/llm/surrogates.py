r"""Replacing personal data and secrets with surrogates of the same kind.

E-mail addresses, phone numbers, payment cards, bank accounts (IBAN), social security numbers,
IPv4 and IPv6 addresses, hexadecimal secrets, access keys and names after an honorific or title
are found in the text. Each gets a surrogate drawn from a keyed hash: the same entity has the same
surrogate wherever it occurs and however it is written, and without the key nobody can tell which
entity it stands for. A surrogate keeps the type, the digits' layout, country code and card issuer,
upper case, and for names the gender and script. Cards and bank accounts are told from other
numbers by their check digits, and their surrogates have right ones too.

A name is replaced word by word, so "Mr Smith" and "Mr. John Smith" keep a surname in common.
Later and earlier mentions of a person in the same document, with or without the first name, are
found by the names that stand after an honorific there.

Surrogates of the whole corpus are checked before they are used. If two entities have drawn
the same one, or one that is itself an entity of the corpus, the later draws again, until all
differ; names get longer with each draw. Everything is DataFrame expressions. Only rows with
entities are stored and joined; the others pass through.

Defined results: null and empty texts stay as they are; repeated rows stay and get equal
surrogates; other columns are kept. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.common import stored
from ratingkit.plans.workspace import cut_lineage

CARD_START, CARD_END = r"(?<![\p{L}\p{N}.])", r"(?![\p{L}\p{N}])"
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
MALE = ["Mr", "Herr", "Señor", "Monsieur", "господин"]
FEMALE = ["Mrs", "Ms", "Miss", "Frau", "Señora", "Madame", "Mme", "госпожа"]
TITLES = ["Dr", "Prof"]
HONORIFIC = rf"(?:{'|'.join(MALE + FEMALE + TITLES)})\.? "
# Small words inside names, and capitalized words that follow an abbreviation but are no names.
PARTICLES = "(?:(?:van|von|de|der|den|del|della|di|da|la|le|du|dos) )"
NO_NAMES = r"(?!(?:The|He|She|It|We|They|I|You|This|That|And|But|In|On|At|A)(?!\p{L}))"
NAME_WORD = rf"{NO_NAMES}\p{{Lu}}(?:['’]\p{{Lu}})?\p{{L}}*\p{{Ll}}(?:['’-]\p{{Lu}}\p{{L}}*\p{{Ll}})*(?!\p{{L}})"
# With a country code, in groups of three and four digits or of two to four; then without one.
PHONES = [
    r"(?<![\p{L}\p{N}])\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)",
    r"(?<![\p{L}\p{N}])\+(?=(?:[ .()-]{0,3}\d){8})\d{1,3}[ .-]?(?:\(0\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){2,4}(?!\d)",
    r"(?<![\p{L}\p{N}])\(\d{3}\) ?\d{3}-\d{4}(?!\d)",
    r"(?<![\p{L}\p{N}.-])(?:0\d(?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})|[6-9]\d\d(?: \d\d){3}|\d{3}-\d{3}-\d{4}|\d{3}\.\d{3}\.\d{4})(?![\p{L}\p{N}]|[.-]\d)",
]
LOCAL_PHONE = r"^(?:0\d(?:[ .-]\d\d){4}|\d{3}(?: \d\d){3}|\d{3}[.-]\d{3}[.-]\d{4})$"
COUNTRY_CODE = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
HEX, IPV6_START = "[0-9A-Fa-f]{1,4}", "(?:[23][0-9A-Fa-f]{3}|[Ff][C-Ec-e][0-9A-Fa-f]{2})"
# In the order in which they are tried; the first that fits at a place decides.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "secret": r"(?<![\p{L}\p{N}])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128}|A[KS]IA[A-Z0-9]{16})(?![\p{L}\p{N}])",
    "iban": r"(?<![\p{L}\p{N}])[A-Z]{2}\d\d ?[A-Z0-9]{4}(?: ?(?=[A-Z]{0,3}\d)[A-Z0-9]{4}){1,6}(?: ?\d[A-Z0-9]{0,2})?(?![\p{L}\p{N}])",
    "phone": "|".join(PHONES),
    "card": rf"{CARD_START}\d{{4}}[ -]?\d{{4}}[ -]?\d{{4}}[ -]?\d{{1,7}}{CARD_END}",
    "ssn": r"(?<![\p{L}\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}-])",
    "ip": rf"(?<![\p{{L}}\p{{N}}.])(?:{OCTET}\.){{3}}{OCTET}(?![\p{{L}}\p{{N}}]|\.\d)",
    "ipv6": rf"(?<![\p{{L}}\p{{N}}:.]){IPV6_START}(?:(?::{HEX}){{7}}|(?::{HEX}){{0,6}}:(?::{HEX}){{1,6}})(?![\p{{L}}\p{{N}}:])",
    "name": rf"(?<!\p{{L}}){HONORIFIC}{PARTICLES}{{0,3}}{NAME_WORD}(?: {PARTICLES}{{0,3}}{NAME_WORD}){{0,2}}",
}
MAX_DRAWS = 50


def has_entity(text: Column) -> Column:
    """Whether one of the patterns fits somewhere; most texts are settled by the signs, which are quick to look for."""
    numbers = "|".join(PATTERNS[kind] for kind in ("phone", "card", "iban", "ssn", "ip"))
    initials = "".join(sorted({word[0] for word in MALE + FEMALE + TITLES}))
    found = (text.contains("@") & text.rlike(PATTERNS["email"])) | (text.rlike(r"\d") & text.rlike(numbers))
    found = found | (text.contains(":") & text.rlike(PATTERNS["ipv6"])) | text.rlike(PATTERNS["secret"])
    return F.coalesce(found | text.rlike(f"(?=[{initials}])(?:{PATTERNS['name']})"), F.lit(False))


def _all(text: Column, pattern: str) -> Column:
    """Each different match; a look ahead finds those that overlap, so a number is seen also behind other digits."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?=({pattern}))"), F.lit(1)))


def _rest_97(iban: Column) -> Column:
    """The number that an account stands for, its first four characters last and letters as 10 to 35, modulo 97."""
    turned = F.concat(F.substring(iban, 5, 40), F.substring(iban, 1, 4))
    value = lambda c: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1
    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: (rest * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97)


def _names(text: Column) -> Column:
    """The names after an honorific, with it."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(PATTERNS["name"]), F.lit(0)))


def _pattern(text: Column, names: Column) -> Column:
    """What to find in this text: its own cards, accounts and names in place of everything that looks like one."""
    cards = F.filter(_all(text, PATTERNS["card"]), lambda n: F.call_function("luhn_check", F.regexp_replace(n, r"\D", "")))
    accounts = F.filter(_all(text, PATTERNS["iban"]), lambda n: _rest_97(F.regexp_replace(n, " ", "")) == 1)
    # In falling order a longer name comes before its own beginning.
    bare = F.transform(names, lambda n: F.regexp_replace(n, f"^{HONORIFIC}", ""))
    words = F.flatten(F.transform(bare, lambda n: F.regexp_extract_all(n, F.lit(NAME_WORD), F.lit(0))))
    known = F.sort_array(F.array_distinct(F.concat(bare, words)), asc=False)
    own = {"card": (cards, CARD_START, CARD_END), "iban": (accounts, CARD_START, CARD_END)}
    parts = []
    for kind, pattern in PATTERNS.items():
        if kind in own:
            found, before, after = own[kind]
            parts.append(F.when(F.size(found) > 0, F.concat(F.lit(f"{before}(?:"), F.array_join(found, "|"), F.lit(f"){after}"))))
        else:
            parts.append(F.lit(pattern))
    parts.append(F.when(F.size(known) > 0, F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(known, "|"), F.lit(r")(?!\p{L})"))))
    return F.concat_ws("|", *parts)


def _kind(found: Column) -> Column:
    """The type of a match, told by its shape."""
    kind = F.when(found.contains("@"), "email").when(found.rlike("^(?:[0-9A-Fa-f]{32,}|A[KS]IA[A-Z0-9]{16})$"), "secret")
    kind = kind.when(found.rlike(r"^[A-Z]{2}\d\d"), "iban").when(found.rlike("^[0-9A-Fa-f]{4}:"), "ipv6").when(found.rlike(r"^\p{L}"), "name")
    kind = kind.when(found.rlike(rf"^[+(]|{LOCAL_PHONE}"), "phone")
    return kind.when(found.rlike(r"^\d+\."), "ip").when(found.rlike(r"^\d{3}-\d\d-"), "ssn").otherwise("card")


def _any_with(names: Column, honorific: str, part: Column) -> Column:
    """Whether a name with such an honorific holds the words of ``part``."""
    space = F.lit(" ")
    return F.exists(names, lambda n: n.rlike(honorific) & F.concat(n, space).contains(F.concat(space, part, space)))


def _gender(found: Column, names: Column) -> Column:
    """``f``, ``m`` or ``x`` for a name: by its honorific, else by that of the same name or surname in the text."""
    woman, man = (rf"^(?:{'|'.join(words)})\.? " for words in (FEMALE, MALE))
    bare = F.regexp_replace(found, f"^{HONORIFIC}", "")
    gender = F.when(found.rlike(woman), "f").when(found.rlike(man), "m")
    for part in (bare, F.substring_index(bare, " ", -1)):
        gender = gender.when(_any_with(names, woman, part), "f").when(_any_with(names, man, part), "m")
    return gender.otherwise("x")


def _entity(kind: Column, found: Column, gender: Column) -> Column:
    """One spelling for all ways to write an entity: digits of numbers, lower case of the rest; a name's word with its gender."""
    entity = F.when(kind.isin("phone", "card", "ssn"), F.regexp_replace(found, r"\D", "")).when(kind == "iban", F.regexp_replace(found, " ", ""))
    return entity.when(kind == "name", F.concat_ws(" ", gender, F.lower(F.regexp_replace(found, "[ -]$", "")))).otherwise(F.lower(found))


def _digits(code: Column, start: int) -> Column:
    """15 decimal digits from 15 hexadecimal ones."""
    return F.substring(F.lpad(F.conv(F.substring(code, start, 15), 16, 10), 18, "0"), 4, 15)


def _syllables(code: Column, consonants: str, vowels: str) -> Column:
    """The hexadecimal digits of ``code`` as consonants and vowels by turns."""
    digits = F.split(code, "")
    hexadecimal = "0123456789abcdef"
    letters = F.transform(digits, lambda c, i: F.when(i % 2 == 0, F.translate(c, hexadecimal, consonants)).otherwise(F.translate(c, hexadecimal, vowels)))
    return F.array_join(letters, "")


def _with_check_digit(number: Column) -> Column:
    """The number with its last digit changed so that the Luhn check accepts it."""
    body = number.substr(F.lit(1), F.length(number) - 1)
    ends = F.array(*(F.lit(str(d)) for d in range(10)))
    return F.concat(body, F.filter(ends, lambda d: F.call_function("luhn_check", F.concat(body, d)))[0])


def _surrogate(key: str, kind: Column, entity: Column, draw: Column) -> Column:
    """The surrogate of an entity at its ``draw``-th attempt, in the spelling of ``_entity``."""
    code = F.sha2(F.concat_ws("\x1f", F.lit(key), draw, kind, entity), 256)
    letters = F.translate(code, "0123456789abcdef", "ghijklmnopqrstuv")
    size = F.length(entity)
    digits = F.concat(_digits(code, 1), _digits(code, 16))
    # A phone number keeps its country code or the 0 and the digit after it, a card its first digit.
    code_size = F.when(size > 10, F.length(F.regexp_extract(entity, COUNTRY_CODE, 0))).when(entity.startswith("0"), 2).otherwise(0)
    lead = F.when(kind == "phone", code_size).when(kind == "card", 1).otherwise(0)
    number = F.concat(entity.substr(F.lit(1), lead), digits.substr(F.lit(1), size - lead))
    number = F.when(kind == "card", _with_check_digit(number)).otherwise(number)
    ip = F.concat_ws(".", *(F.conv(F.substring(code, 2 * i + 1, 2), 16, 10) for i in range(4)))
    ipv6 = F.concat_ws(":", F.substring(entity, 1, 4), *(F.substring(code, 4 * i + 1, 4) for i in range(7)))
    # An access key keeps the four letters that tell its type.
    key_type = F.regexp_extract(entity, "^a[ks]ia", 0)
    secret = F.concat(key_type, F.concat(code, F.sha2(code, 256)).substr(F.lit(1), size - F.length(key_type)))
    account = F.concat(F.substring(entity, 1, 2), F.lit("00"), _with_digits(F.substring(entity, 5, 40), digits))
    iban = F.concat(F.substring(entity, 1, 2), F.lpad((98 - _rest_97(account)).cast("string"), 2, "0"), F.substring(account, 5, 40))
    email = F.concat(F.substring(letters, 1, 12), F.lit("@"), F.substring(letters, 13, 8), F.lit(".example"))
    gender = F.substring(entity, 1, 1)
    length = 8 + 2 * draw
    latin = F.concat(
        _syllables(code, "bdfglmnprstvklmn", "aeiouaeiouaeioua").substr(F.lit(1), length),
        F.when(gender == "f", "na").when(gender == "m", "ro").otherwise("l"),
    )
    cyrillic = F.concat(
        _syllables(code, "бвгдзклмнпрстфлм", "аеиоуаеиоуаеиоуа").substr(F.lit(1), length),
        F.when(gender == "f", "на").when(gender == "m", "ров").otherwise("ль"),
    )
    name = F.concat_ws(" ", gender, F.when(entity.rlike(r"\p{IsCyrillic}"), cyrillic).otherwise(latin))
    own = {"email": email, "ip": ip, "ipv6": ipv6, "secret": secret, "iban": iban, "name": name}
    surrogate = number
    for which, value in own.items():
        surrogate = F.when(kind == which, value).otherwise(surrogate)
    return surrogate


def _with_digits(layout: Column, digits: Column) -> Column:
    """``layout`` with its digits replaced by ``digits``, one after the other."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))

    def put(done: Column, char: Column) -> Column:
        digit = char.rlike(r"\d")
        return F.struct(
            F.concat(done["text"], F.when(digit, digits.substr(done["next"], F.lit(1))).otherwise(char)).alias("text"),
            (done["next"] + digit.cast("int")).alias("next"),
        )

    return F.aggregate(F.split(layout, ""), start, put)["text"]


def _as_written(kind: Column, found: Column, surrogate: Column) -> Column:
    """The surrogate in the layout and case of the text it replaces."""
    number = _with_digits(found, F.regexp_replace(surrogate, r"\D", ""))
    name = F.concat(F.initcap(F.substring(surrogate, 3, 100)), F.regexp_extract(found, "[ -]$", 0))
    other = F.when((found == F.upper(found)) & (found != F.lower(found)), F.upper(surrogate)).otherwise(surrogate)
    return F.when(kind.isin("phone", "card", "ssn", "iban"), number).when(kind == "name", name).otherwise(other)


def assign(entities: DataFrame, key: str) -> DataFrame:
    """``kind, entity, surrogate`` for distinct ``kind, entity`` rows; no surrogate occurs twice or is an entity."""
    taken = entities.select("kind", F.col("entity").alias("surrogate"), F.lit(-1).alias("draw"), F.lit("").alias("entity"))
    drawn = entities.withColumn("draw", F.lit(0))
    for _ in range(MAX_DRAWS):
        named = drawn.withColumn("surrogate", _surrogate(key, F.col("kind"), F.col("entity"), F.col("draw")))
        named = cut_lineage(named)
        # The first holder keeps a surrogate: an entity of the corpus, else the one with the fewest draws.
        holders = named.unionByName(taken).groupBy("kind", "surrogate").agg(
            F.min(F.struct("draw", "entity")).alias("holder"), F.count(F.lit(1)).alias("n")
        )
        contested = holders.where("n > 1").select("kind", "surrogate", "holder")
        if contested.isEmpty():
            return named.select("kind", "entity", "surrogate")
        lost = F.col("holder").isNotNull() & (F.col("holder") != F.struct("draw", "entity"))
        drawn = named.join(contested, ["kind", "surrogate"], "left").select(
            "kind", "entity", (F.col("draw") + F.when(lost, 1).otherwise(0)).alias("draw")
        )
    raise RuntimeError(f"some entities have no surrogate of their own after {MAX_DRAWS} draws")


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every entity in ``text`` replaced, and ``n_entities BIGINT``."""
    columns = [c for c in docs.columns if c != "n_entities"]
    found = has_entity(F.col("text"))
    pattern = F.col("pattern")
    hits = docs.where(found).select(F.struct(*columns).alias("row"), _names(F.col("text")).alias("names"))
    hits = hits.select("row", "names", _pattern(F.col("row.text"), F.col("names")).alias("pattern"))
    hits = stored(
        hits.select(
            F.monotonically_increasing_id().alias("id"),
            "row",
            "names",
            "pattern",
            F.regexp_extract_all("row.text", pattern, F.lit(0)).alias("found"),
        ),
        "entities",
    )
    single = hits.select("id", "names", F.posexplode("found").alias("nth", "found")).withColumn("kind", _kind(F.col("found")))
    gender = F.when(F.col("kind") == "name", _gender(F.col("found"), F.col("names")))
    # A name is replaced word by word; its honorific and small words stay.
    words = F.when(F.col("kind") == "name", F.split("found", "(?<=[ -])")).otherwise(F.array("found"))
    single = single.select("id", "nth", "kind", gender.alias("gender"), F.posexplode(words).alias("part", "found"))
    stays = (F.col("kind") == "name") & F.col("found").rlike(rf"^(?:{HONORIFIC}|{PARTICLES})$")
    single = single.withColumn("entity", F.when(~stays, _entity(F.col("kind"), F.col("found"), F.col("gender"))))
    surrogates = assign(single.where("entity IS NOT NULL").select("kind", "entity").distinct(), key)
    written = F.coalesce(_as_written(F.col("kind"), F.col("found"), F.col("surrogate")), F.col("found"))
    new = single.join(surrogates, ["kind", "entity"], "left").select("id", "nth", F.struct("part", written.alias("text")).alias("new"))
    new = new.groupBy("id", "nth").agg(F.array_join(F.sort_array(F.collect_list("new"))["text"], "").alias("text"))
    new = new.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("nth", "text")))["text"].alias("new"))
    between = F.split(F.col("row.text"), pattern, -1)
    pairs = F.zip_with(between, F.concat("new", F.array(F.lit(""))), lambda a, b: F.array(a, b))
    text = F.array_join(F.flatten(pairs), "")
    text = F.when(F.col("new").isNull(), F.col("row.text")).otherwise(text)
    replaced = hits.join(new, "id", "left").select(
        *(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in columns),
        F.coalesce(F.size("new"), F.lit(0)).cast("bigint").alias("n_entities"),
    )
    untouched = docs.where(~found).select(*columns, F.lit(0).cast("bigint").alias("n_entities"))
    return untouched.unionByName(replaced)
