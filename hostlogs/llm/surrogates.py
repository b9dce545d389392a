"""Personal data and secrets in texts, replaced by surrogates.

A detected entity is replaced by an invented one of the same type and format:
digits become digits, letters become letters of the same case, separators,
country codes, mail domains and the words before a password stay, and names get
names of the same gender and script. Names are found after a title and then
replaced wherever they stand in that text, with the initials before them.
Surrogates derive from a secret key, so an entity has one surrogate in all texts,
however it is written. Where two entities would get the same surrogate, or one
would get a value that really occurs, a new one is drawn until all are distinct.

Tables that are written on the way hold entities only encrypted or as keyed
digests, and the key reaches them through a subquery, whose value no plan shows.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlogs.runtime import write_and_reload

TITLES = "Mr|Mrs|Ms|Miss|Dr|Herr|Frau|Monsieur|Madame|Señor|Señora|господин|госпожа"
#: Capitalised words that are no names though they may stand between or after names.
NO_NAMES = (
    "Jr|Sr|II|III|IV|The|This|That|Then|There|He|She|It|They|We|You|His|Her|Their|My|Our|But|And|Or|If|In|On|At|For|From|To|When|While|After|Before|"
    "As|Is|Was|Has|Did|Der|Die|Das|Er|Sie|Es|Wir|Und|Aber|Le|La|Les|Il|Elle|Et|El|Los|Las|Él|Ella|Он|Она|Они|Это|Но|И|В"
)
PARTICLE = r"(?:(?:van|von|zu|der|den|de|del|della|di|da|dos|du|la|le|el|al|bin|ibn|ben|ter|ten|af|av) |(?:al|el)-|[dl]['’])"
START, END = r"(?<![\p{L}\p{M}\p{N}_])", r"(?![\p{L}\p{M}\p{N}_])"
TITLE = rf"{START}(?:{TITLES})(?:\.\s{{0,2}}|[\s\xA0]{{1,2}})"
#: A single letter; without a dot, A and I count only after a title, as they are words too.
INITIAL = rf"{START}(?:\p{{Lu}}(?=\.)|[\p{{Lu}}&&[^AI]]|(?<=\b(?:{TITLES})\.? )\p{{Lu}}){END}"
GAP = r"[. \xA0-]{1,2}"
#: A given or family name, such as Smith, O'Brien or Smith-Jones, without a possessive s.
NAME = rf"{START}(?!(?:{TITLES}|{NO_NAMES}){END})\p{{Lu}}(?:['’]\p{{Lu}})?[\p{{L}}\p{{M}}]++(?:['’-]\p{{Lu}}[\p{{L}}\p{{M}}]*+)*+"
BEFORE_NAME = rf"(?:{TITLE}|{PARTICLE}|{INITIAL}{GAP})*+"
FEMALE, MALE = "Mrs|Ms|Miss|Frau|Madame|Señora|госпожа", "Mr|Herr|Monsieur|Señor|господин"
PHONE_REST = r"[ .-]?\d{3,4}[ .-]?\d{3,4}(?![\w-])"
#: What is looked for, in order of precedence. Possessive repeats keep long tokens linear.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "secret": r"(?i)\b(?:password|passwd|secret|token|api_?key)\s?[=:]\s?[\"']?[^\s\"']{6,}+(?-i)",
    "cloud_key": r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)",
    # Three plain numbers in a row are no phone number: it has a country code, brackets, dashes, dots or a word before it.
    "phone": rf"(?:(?<![\w+])(?:\+\d{{1,3}}[ .-]?(?:\(\d{{3}}\)|\d{{3}})|\(\d{{3}}\)){PHONE_REST}|"
    r"(?<![\w.+-])(?:\d{3}-\d{3,4}-\d{3,4}|\d{3}\.\d{3,4}\.\d{4})(?![\w-]|\.\d)|"
    rf"(?<=\b(?:[Cc]all|[Pp]hone|[Tt]el|[Ff]ax|[Mm]obile)[.:]? )\d{{3}}{PHONE_REST})",
    "long_phone": r"(?<![\w+])\+\d(?:[ .()-]{0,2}\d){7,13}(?!\w)",
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<![\w.-])[3-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\w)",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
}
ANY_ENTITY = "|".join(PATTERNS.values())
TITLED_NAME = rf"{TITLE}{BEFORE_NAME}{NAME}(?:[ \xA0]{BEFORE_NAME}{NAME})*+"
#: What stays of an entity: its start, or for an address the domain.
KEPT_START = {
    "secret": r"^\w+\s?[=:]\s?[\"']?",
    "cloud_key": "^....",
    "phone": r"^\+\d",
    "long_phone": r"^\+\d",
    "card": r"^\d",
    "iban": "^..",
}
GIVEN_NAMES = {
    "female latin": ["Anna", "Clara", "Elena", "Emma", "Laura", "Linda", "Maria", "Mary", "Nina", "Sarah", "Sofia", "Susan"],
    "male latin": ["Adam", "Carlos", "David", "Hans", "James", "John", "Lucas", "Martin", "Paul", "Peter", "Robert", "Thomas"],
    "female cyrillic": ["Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Татьяна"],
    "male cyrillic": ["Андрей", "Борис", "Виктор", "Иван", "Олег", "Павел", "Пётр", "Сергей"],
    "female greek": ["Άννα", "Βασιλική", "Δήμητρα", "Ειρήνη", "Ελένη", "Κατερίνα", "Μαρία", "Σοφία"],
    "male greek": ["Αντώνης", "Γιάννης", "Γιώργος", "Δημήτρης", "Κώστας", "Νίκος", "Παύλος", "Πέτρος"],
    "female armenian": ["Անահիտ", "Արփինե", "Գայանե", "Լուսինե", "Մարիամ", "Նարե", "Շուշան", "Սոնա"],
    "male armenian": ["Արամ", "Արմեն", "Գագիկ", "Դավիթ", "Կարեն", "Հայկ", "Վահան", "Տիգրան"],
}
SYLLABLES = {
    "latin": ["ba", "den", "fol", "gar", "hin", "kel", "lor", "mas", "nev", "pol", "rin", "sto", "tam", "var", "wes", "zel"],
    "cyrillic": ["ба", "вер", "гор", "дан", "жел", "зин", "кол", "лав", "мир", "нос", "пет", "рад", "сав", "тим", "фед", "чер"],
    "greek": ["βα", "γο", "δε", "ζε", "θα", "κα", "κο", "λι", "μα", "νι", "πο", "ρε", "σα", "το", "φι", "χα"],
    "armenian": ["բա", "գե", "դի", "զա", "թո", "լի", "խա", "կա", "հա", "մի", "նա", "պե", "ռո", "սա", "տի", "վա"],
}
#: First and last capital letter of the rarer scripts that have capitals; their names are drawn letter by letter.
RARE_SCRIPTS = {
    "georgian": (0x1C90, 0x1CB0),
    "cherokee": (0x13A0, 0x13EF),
    "coptic": (0x2C80, 0x2CB0),
    "glagolitic": (0x2C00, 0x2C2E),
    "deseret": (0x10400, 0x10427),
    "osage": (0x104B0, 0x104D3),
    "old_hungarian": (0x10C80, 0x10CB2),
    "warang_citi": (0x118A0, 0x118BF),
    "medefaidrin": (0x16E40, 0x16E5F),
    "adlam": (0x1E900, 0x1E921),
}
SYLLABLES |= {script: [c.lower() for c in map(chr, range(a, b + 1)) if c.isupper()] for script, (a, b) in RARE_SCRIPTS.items()}
#: Capital letters by script, accented Latin ones apart.
ALPHABETS = [
    "".join(c for c in map(chr, range(first, last + 1)) if c.isupper())
    for first, last in ((0x41, 0x5A), (0xC0, 0x24F), (0x1E00, 0x1EFF), (0x386, 0x3AB), (0x400, 0x52F), (0x531, 0x556), *RARE_SCRIPTS.values())
]


def has_title(text: Column) -> Column:
    return reduce(or_, (text.contains(title) for title in TITLES.split("|")))


def titled_names(text: Column) -> Column:
    """The distinct (name, female, given) that stand after a title in a text.

    female is 1 after a woman's title, -1 after a man's, else 0; given is 1 where
    another name follows, else -1. Longer names come before their own beginnings.
    """

    def names_of(titled: Column) -> Column:
        female = F.when(titled.rlike(f"^(?:{FEMALE}){END}"), 1).when(titled.rlike(f"^(?:{MALE}){END}"), -1).otherwise(0)
        names = F.regexp_extract_all(titled, F.lit(NAME), F.lit(0))
        last = F.size(names) - 1
        return F.transform(names, lambda x, i: F.struct(x.alias("name"), female.alias("female"), F.when(i < last, 1).otherwise(-1).alias("given")))

    names = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(TITLED_NAME), F.lit(0)), names_of))
    nobody = F.array().cast("array<struct<name:string,female:int,given:int>>")
    return F.when(has_title(text), F.sort_array(F.array_distinct(names), asc=False)).otherwise(nobody)


def entity_pattern(names: Column) -> Column:
    """What is replaced in a text with these names: all other entities, the names, and initials before them."""
    any_name = F.concat(F.lit("(?:"), F.array_join(F.array_distinct(names["name"]), "|"), F.lit(f"){END}"))
    initial = F.lit(rf"|{INITIAL}(?={GAP}(?:\p{{Lu}}{GAP}){{0,3}}{PARTICLE}{{0,2}}")
    with_names = F.concat(F.lit(rf"{ANY_ENTITY}|{START}(?=\p{{Lu}})"), any_name, initial, any_name, F.lit(")"))
    return F.when(F.size(names) > 0, with_names).otherwise(ANY_ENTITY)


def has_entities(text: Column) -> Column:
    """Whether a text holds an entity; null has none.

    Every entity but a name or a cloud key has one of a few signs, a name has a
    title and a cloud key its first letters, so most texts are settled by a plain
    search for these.
    """
    likely = text.contains("AKIA") | text.contains("ASIA") | text.rlike("[0-9@=:]")
    return F.coalesce(likely & text.rlike(ANY_ENTITY) | has_title(text) & text.rlike(TITLED_NAME), F.lit(False))


def entity_kind(value: Column) -> Column:
    """The first pattern that the whole value fits; a value cut from its text as a name fits none."""
    pairs = [(F.lit(kind), value.rlike(f"^(?:{p})$")) for kind, p in PATTERNS.items()]
    pairs.append((F.lit("phone"), value.rlike(r"^\d[\d .-]+$")))  # told by the word before it, which is not part of it
    pairs.append((F.lit("initial"), F.char_length(value) == 1))
    return F.coalesce(*(F.when(fits, kind) for kind, fits in pairs), F.lit("name"))


def _by_kind(kind: Column, texts: dict[str, Column], other: Column) -> Column:
    return F.coalesce(*(F.when(kind == k, x) for k, x in texts.items()), other)


def changeable(value: Column, kind: Column) -> Column:
    """The part of an entity that is replaced."""
    parts = {k: F.regexp_replace(value, p, "") for k, p in KEPT_START.items()}
    return _by_kind(kind, parts | {"email": F.regexp_extract(value, "^[^@]+", 0)}, value)


def identity(value: Column, kind: Column) -> Column:
    """The same string for every way to write an entity; secrets and names count as written."""
    body = changeable(value, kind)
    loose = F.concat(F.lower(F.regexp_replace(body, r"[^\p{L}\p{N}]", "")), F.when(kind == "email", F.lower(F.regexp_extract(value, "@.*", 0))).otherwise(""))
    return F.when(kind.isin("secret", "cloud_key", "ip", "name", "initial"), body).otherwise(loose)


def _drawn(digest: Column, place: Column | int) -> Column:
    """The number from 0 to 255 that a digest of 64 bytes holds at a place, going round after the last."""
    place = F.lit(place) if isinstance(place, int) else place
    return F.conv(F.substring(digest, F.pmod(place * 2, F.lit(128)) + 1, F.lit(2)), 16, 10).cast("int") + F.floor(place / 64).cast("int")


def _same_format(body: Column, digest: Column, letters: Column) -> Column:
    """The text with each letter and digit replaced by a drawn one of its class, of the first ``letters`` ones."""

    def step(state: Column, sign: Column) -> Column:
        drawn = _drawn(digest, state["at"])
        upper, digit, letter = sign.rlike(r"\p{Lu}"), sign.rlike(r"\p{N}"), sign.rlike(r"\p{L}")
        new = F.when(digit, (drawn % 10).cast("string")).when(upper, F.char(drawn % letters + 65)).when(letter, F.char(drawn % letters + 97))
        return F.struct(
            F.concat(state["out"], F.coalesce(new, sign)).alias("out"),
            (state["at"] + F.when(digit | letter, 1).otherwise(0)).alias("at"),
        )

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    return F.aggregate(F.regexp_extract_all(body, F.lit("(?s)."), F.lit(0)), start, step, lambda s: s["out"])


def _script(name: Column) -> Column:
    return F.coalesce(*(F.when(name.rlike(rf"^\p{{Is{script}}}"), script) for script in SYLLABLES), F.lit("latin"))


def name_list(name: Column, female: Column, given: Column) -> Column:
    """Which of the lists of given names a name's surrogate comes from; null for family names.

    ``female`` and ``given`` are positive where most titles and places say so.
    Where no title tells the gender, either list may be taken.
    """
    listed = (F.when(name.isin(names), key) for key, names in GIVEN_NAMES.items())
    gender = F.when(female > 0, "female").when(female < 0, "male").when(F.crc32(name) % 2 == 0, "female").otherwise("male")
    key = F.concat_ws(" ", gender, _script(name))
    return F.coalesce(*listed, F.when((given > 0) & key.isin(list(GIVEN_NAMES)), key))


def _choice(key: Column, lists: dict[str, list[str]]) -> Column:
    return F.coalesce(*(F.when(key == k, F.array(*map(F.lit, values))) for k, values in lists.items()))


def _name(value: Column, digest: Column, key: str) -> Column:
    """Another given name of the same list, or an invented family name of the same script.

    Later attempts join several given names, as the lists are short.
    """
    attempt, names = F.col("attempt").cast("int"), F.col("names")
    swapped = []
    for listed in GIVEN_NAMES.values():
        shift = sum(key.encode()) % (len(listed) - 1) + 1  # one shift for the whole list keeps names distinct
        swapped.append(F.create_map(*(F.lit(x) for i, n in enumerate(listed) for x in (n, listed[(i + shift) % len(listed)])))[value])

    def drawn(parts: Column, last: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.get(parts, _drawn(digest, i) % F.size(parts)))

    given = F.array_join(drawn(_choice(names, GIVEN_NAMES), attempt), "-")
    family = F.initcap(F.array_join(drawn(_choice(_script(value), SYLLABLES), F.floor(attempt / 4).cast("int") + 3), ""))
    return F.when(attempt == 0, F.coalesce(*swapped, F.when(names.isNotNull(), given), family)).when(names.isNotNull(), given).otherwise(family)


def _initial(value: Column, key: str) -> Column:
    """Another capital letter of the same alphabet, a different one for each."""
    shifted = ""
    for letters in ALPHABETS:
        shift = sum(key.encode()) % (len(letters) - 1) + 1
        shifted += letters[shift:] + letters[:shift]
    return F.translate(value, "".join(ALPHABETS), shifted)


class Vault:
    """Encrypts entities and names them by keyed digests, with a key that no plan shows."""

    def __init__(self, spark: SparkSession, key: str):
        self._key = spark.createDataFrame([(hashlib.sha256(key.encode()).hexdigest(),)], "secret string").scalar()

    def name(self, kind: Column, entity: Column) -> Column:
        """The same digest wherever an entity occurs."""
        return F.sha2(F.concat_ws("|", self._key, kind, entity), 256)

    def seal(self, value: Column) -> Column:
        """The value encrypted; equal values stay equal."""
        start = F.unhex(F.md5(F.concat(self._key, value)))
        return F.aes_encrypt(value, F.unhex(self._key), F.lit("CBC"), F.lit("PKCS"), start)

    def open(self, sealed: Column | str) -> Column:
        return F.aes_decrypt(sealed, F.unhex(self._key), F.lit("CBC"), F.lit("PKCS")).cast("string")


def add_surrogates(rows: DataFrame, key: str) -> DataFrame:
    """Add ``new``, the replacement of each (kind, entity, value, names, attempt); later attempts give other ones.

    Where a short format has too few values, each fourth attempt makes it longer by one sign.
    """
    # Columns of their own keep Spark from writing out these expressions at every use.
    digest = F.sha2(F.concat_ws("|", F.col("attempt").cast("string"), "entity"), 512)
    longer = F.floor(F.col("attempt") / 4).cast("int")
    body = changeable(F.col("value"), F.col("kind"))
    body = F.when(longer > 0, F.concat(body, F.repeat(F.lit("x"), longer))).otherwise(body)
    rows = rows.withColumn("_digest", digest).withColumn("_body", body)
    value, kind, digest = F.col("value"), F.col("kind"), F.col("_digest")
    start = _by_kind(kind, {k: F.regexp_extract(value, p, 0) for k, p in KEPT_START.items()}, F.lit(""))
    end = F.when(kind == "email", F.regexp_extract(value, "@.*", 0)).otherwise("")
    address = F.concat_ws(".", *((_drawn(digest, i) % 254 + 1).cast("string") for i in range(4)))
    new = F.when(kind == "ip", address).when(kind == "name", _name(value, digest, key)).when(kind == "initial", _initial(value, key))
    letters = F.when((kind == "secret") & F.col("_body").rlike("^[0-9a-f]+$"), 6).otherwise(26)
    new = new.otherwise(F.concat(start, _same_format(F.col("_body"), digest, letters), end))
    return rows.withColumn("new", new).drop("_digest", "_body")


def distinct_surrogates(found: DataFrame, key: str, vault: Vault) -> DataFrame:
    """(entity, names, attempt) of given names and of entities for which the first surrogate was taken.

    ``found`` has a row per distinct ``entity``, with one way to write it as
    ``sealed`` and the list for given names as ``names``. Rounds end when no two share a surrogate and none is real.
    """
    draws = found.withColumn("attempt", F.lit(0))
    while True:
        drawn = add_surrogates(draws.withColumn("value", vault.open("sealed")), key)
        drawn = drawn.withColumn("drawn", vault.name(F.col("kind"), identity(F.col("new"), F.col("kind"))))
        draws = write_and_reload(drawn.drop("new", "value"), "surrogates")
        owner = draws.groupBy("drawn").agg(F.min(F.struct("attempt", "entity")).alias("owner"), F.count("*").alias("n"))
        # Given names and initials swap places within their lists, so they may well be real.
        real = found.filter("kind NOT IN ('name', 'initial')").select(F.col("entity").alias("drawn"), F.lit(True).alias("real"))
        taken = owner.join(real, "drawn", "left").filter("n > 1 OR real")
        if taken.isEmpty():
            return draws.filter("attempt > 0 OR names IS NOT NULL").select("entity", "names", "attempt")
        late = F.col("real").isNotNull() | (F.col("n") > 1) & (F.col("owner.entity") != F.col("entity"))
        draws = draws.join(taken, "drawn", "left").select(*found.columns, (F.col("attempt") + F.when(late, 1).otherwise(0)).alias("attempt"))


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = "n_replaced") -> DataFrame:
    """The documents with surrogates in their texts.

    Texts without entities, null and empty ones included, stay as they are, and
    so do all other columns and the number of rows. ``count_col`` names a further
    column for the number of replacements, which takes the place of one that has
    this name; with None there is none. Whoever has ``key`` can tell which
    surrogate belongs to a known entity, so keep it secret.
    """
    vault = Vault(docs.sparkSession, key)
    text = F.col("_text")
    rows = docs.select(F.struct(*docs.columns).alias("_row"), F.col(text_col).alias("_text"))
    with_entities = rows.filter(has_entities(text)).withColumn("_key", vault.name(F.lit("text"), text))
    with_entities = with_entities.withColumn("_people", titled_names(text)).withColumn("_pattern", entity_pattern(F.col("_people")))
    lists = with_entities.select("_key", "_people", F.regexp_extract_all(text, "_pattern", F.lit(0)).alias("values")).distinct()
    values = lists.select("_key", "_people", F.posexplode("values").alias("at", "value")).withColumn("kind", entity_kind(F.col("value")))
    same = F.filter("_people", lambda x: x["name"] == F.col("value"))
    female = F.aggregate(same, F.lit(0), lambda n, x: n + x["female"])
    given = F.aggregate(same, F.lit(0), lambda n, x: n + x["given"])
    entity = vault.name(F.col("kind"), identity(F.col("value"), F.col("kind")))
    values = values.select("_key", "at", "kind", vault.seal(F.col("value")).alias("sealed"), entity.alias("entity"), female.alias("female"), given.alias("given"))
    values = write_and_reload(values, "entities")
    found = values.groupBy("entity").agg(
        F.min("kind").alias("kind"), F.min("sealed").alias("sealed"), F.sum("female").alias("female"), F.sum("given").alias("given")
    )
    names = F.when(F.col("kind") == "name", name_list(vault.open("sealed"), F.col("female"), F.col("given")))
    found = found.select("entity", "kind", "sealed", names.alias("names"))
    again = distinct_surrogates(found, key, vault)
    replaced = values.join(again, "entity", "left").withColumn("attempt", F.coalesce("attempt", F.lit(0)))
    replaced = add_surrogates(replaced.withColumn("value", vault.open("sealed")), key).select("_key", "at", "new")
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("at", "new"))), lambda x: x["new"])
    replaced = replaced.groupBy("_key").agg(in_order.alias("_new"))
    gaps = F.split(text, F.col("_pattern"), -1)
    pairs = F.zip_with("_new", F.slice("_gaps", 2, F.size("_new")), lambda new, gap: F.concat(new, gap))
    changed = with_entities.join(replaced, "_key").withColumn("_gaps", gaps)
    changed = changed.select("_row", F.concat(F.get("_gaps", F.lit(0)), F.array_join(pairs, "")).alias("_text"), F.size("_new").alias("_n"))
    untouched = rows.filter(~has_entities(text)).withColumn("_n", F.lit(0))
    kept = (F.col("_text").alias(c) if c == text_col else F.col("_row")[c].alias(c) for c in docs.columns if c != count_col)
    return untouched.unionByName(changed).select(*kept, *([F.col("_n").alias(count_col)] if count_col else []))
