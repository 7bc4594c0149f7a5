"""Replace personal data by made-up values of the same type and format.

One regular expression per kind finds e-mail addresses, IPv4 addresses, bank accounts (IBAN), social
security, phone and card numbers, and titled names. Mentions of one entity (spelled in another case, or
with other separators) share an identity, and each identity gets one
surrogate for the whole table, made under a secret key. Digits
stay digits where they stood, a name keeps its title, gender and script. Given and family
names are replaced apart, so a person keeps one surname with and without title dot or given name.
A surname that has a title somewhere in a text is replaced throughout it, with the given name before it.

Numbers are permuted: each format has a keyed one-to-one mapping of all its numbers that leaves none
as it was, so distinct ones stay distinct. Where nearly all numbers of a format are in use, a
surrogate can be another real one. Check digits are not kept valid.

Names and addresses are drawn and checked: when two identities draw the same surrogate, or a draw equals an
identity found in the table, all but the first draw again. Draws get longer each time, so they never run out.

Defined results: null texts stay null; texts without personal data are
returned unchanged; repeated rows get equal surrogates. Extra columns are
carried along.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtrawl.llm.quality_rules import STOP_WORDS
from jobtrawl.llm.text import text_key

# Titles that tell a person's gender.
MALE_TITLES = ("Mr", "Herr", "Monsieur", "Señor", "Господин")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "Госпожа")

# Given names and family names by script.
MALE_NAMES = {"latin": ("Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Leon", "Martin", "Oscar", "Paul", "Simon"),
              "cyrillic": ("Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Кирилл", "Максим", "Роман")}
FEMALE_NAMES = {"latin": ("Alma", "Clara", "Diana", "Elisa", "Emma", "Greta", "Helena", "Julia", "Laura", "Maria", "Nora", "Sofia"),
                "cyrillic": ("Алиса", "Вера", "Дарья", "Елена", "Инна", "Лидия", "Мария", "Нина", "Ольга", "Софья")}
FAMILY_STARTS = {"latin": ("Ald", "Ber", "Cor", "Dal", "Fen", "Gar", "Hol", "Kel", "Lin", "Mar", "Nor", "Pel", "Ros", "Sol", "Tor", "Wel"),
                 "cyrillic": ("Бел", "Вол", "Гор", "Дуб", "Зим", "Кар", "Лаз", "Мор", "Нов", "Пол", "Руд", "Сол", "Тих", "Фед")}
FAMILY_MIDDLES = {"latin": ("a", "e", "i", "o", "an", "en", "in", "on", "ar", "er"), "cyrillic": ("ав", "ен", "ин", "ок", "ор", "ун")}
FAMILY_ENDS = {"latin": ("berg", "dale", "feld", "ford", "lund", "mont", "stein", "ton", "ville", "wood"),
               "cyrillic": ("енко", "ских", "чук", "ко")}

TITLE = "(?:" + "|".join(MALE_TITLES + FEMALE_TITLES) + ")\\.? "
# Hyphens and apostrophes belong to a name, but not the possessive "'s".
NAME_WORD = "\\p{Lu}(?:\\p{L}|['’-](?![sS](?!\\p{L}))\\p{L})+"
OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
PATTERNS = {
    "email": "(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\\.[A-Za-z0-9-]+)+",
    "ip": f"(?<![0-9.])(?:{OCTET}\\.){{3}}{OCTET}(?![0-9]|\\.[0-9])",
    "iban": "(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}(?: ?[0-9]{4}){2,6}(?: ?[0-9]{1,3})?(?![A-Za-z0-9])",
    "card": "(?<![0-9-])[0-9]{4}([ -]?)[0-9]{4}\\1[0-9]{4}\\1[0-9]{1,7}(?![0-9])",
    "ssn": "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "phone": "(?<![0-9+])(?:\\+[0-9]{1,3}[ .-]?)?\\(?[0-9]{2,4}\\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])",
    "name": f"(?<!\\p{{L}}){TITLE}{NAME_WORD}(?: {NAME_WORD})?",
}
DIGIT_KINDS = ("iban", "card", "ssn", "phone")
# The back reference counts the groups of the whole expression, where it is the first.
ANY = "|".join(PATTERNS.values())
ANY_OR_CAPITAL = f"{ANY}|(?<!\\p{{L}}){NAME_WORD}"
ROUNDS = 4


def _kind(mention: Column) -> Column:
    """The kind of a mention; ``word`` for a capitalised word without a title."""
    chosen = F.when(mention.contains("@"), F.lit("email"))
    for kind in ("ip", *DIGIT_KINDS):
        chosen = chosen.when(mention.rlike(f"^(?:{PATTERNS[kind]})$"), F.lit(kind))
    return chosen.when(mention.rlike("^" + TITLE), F.lit("name")).otherwise("word")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def identity(mention: Column) -> Column:
    """``(kind, name)``: equal for all spellings of one entity. The name of a number
    is what stays as it is (country code, letters), a slash and the digits to replace."""
    kind = _kind(mention)
    country = F.regexp_extract(mention, "^\\+([0-9]{1,3})[ .-]", 1)
    number = _digits(F.regexp_replace(mention, "^\\+[0-9]{1,3}[ .-]", ""))
    letters = F.regexp_replace(F.replace(mention, F.lit(" "), F.lit("")), "[0-9]", "0")
    name = (F.when(kind == "phone", F.concat_ws("/", country, number))
            .when(kind == "iban", F.concat_ws("/", letters, number))
            .when(kind.isin("card", "ssn"), F.concat(F.lit("/"), number))
            .when(kind == "ip", F.regexp_replace(mention, "(?<![0-9])0+(?=[0-9])", "")).otherwise(F.lower(mention)))
    return F.struct(kind.alias("kind"), name.alias("name"))


def _permute(left: Column, right: Column, lefts: Column, rights: Column, seed: Column) -> Column:
    """``(left, right)``: a keyed one-to-one mapping of pairs below ``(lefts, rights)`` without fixed points.

    Rounds add a hash of one half to the other; then one is added, and the rounds are taken back.
    """
    steps = [(i, 1) for i in range(ROUNDS + 1)] + [(i, -1) for i in reversed(range(ROUNDS))]

    def change(step: Column, half: Column, size: Column) -> Column:
        hashed = F.conv(F.substring(F.sha2(F.concat_ws("\x1f", seed, step["turn"], half), 256), 1, 15), 16, 10).cast("long")
        return F.when(step["turn"] == ROUNDS, F.lit(1).cast("long")).otherwise(F.pmod(hashed, size)) * step["sign"]

    return F.aggregate(
        F.array(*[F.struct(F.lit(i).alias("turn"), F.lit(sign).alias("sign")) for i, sign in steps]),
        F.struct(left.alias("left"), right.alias("right")),
        lambda now, step: F.when(step["turn"] % 2 == 0, F.struct(
            F.pmod(now["left"] + change(step, now["right"], lefts), lefts).alias("left"), now["right"].alias("right"))).otherwise(
            F.struct(now["left"].alias("left"), F.pmod(now["right"] + change(step, now["left"], rights), rights).alias("right"))))


def permute_numbers(entities: DataFrame, key: str) -> DataFrame:
    """``(who, surrogate)`` for distinct identities of numbers; all digits that a mention holds."""
    digits, fixed = F.substring_index("who.name", "/", -1), F.substring_index("who.name", "/", 1)
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half

    def power(n: Column) -> Column:
        return F.rpad(F.lit("1"), n + 1, F.lit("0")).cast("long")

    long = entities.where(F.col("who.kind").isin(*DIGIT_KINDS)).select("who", half.alias("half"), rest.alias("rest"), _permute(
        F.substring(digits, F.lit(1), half).cast("long"), F.substring(digits, half + 1, rest).cast("long"), power(half), power(rest),
        F.concat_ws("\x1f", F.lit(key), F.col("who.kind"), fixed, F.length(digits))).alias("new"))
    numbers = long.select("who", F.concat(
        F.when(F.col("who.kind") == "phone", fixed).otherwise(""), F.lpad(F.col("new.left").cast("string"), F.col("half"), F.lit("0")),
        F.lpad(F.col("new.right").cast("string"), F.col("rest"), F.lit("0"))).alias("surrogate"))
    part = [F.get(F.split("who.name", "\\."), F.lit(i)).cast("long") for i in range(4)]
    size = F.lit(65536).cast("long")
    addresses = entities.where("who.kind = 'ip'").select("who", _permute(
        part[0] * 256 + part[1], part[2] * 256 + part[3], size, size, F.concat_ws("\x1f", F.lit(key), F.lit("ip"))).alias("new")).select(
        "who", F.concat_ws(".", *[x.cast("int").cast("string") for half in ("new.left", "new.right")
                                  for x in (F.floor(F.col(half) / 256), F.col(half) % 256)]).alias("surrogate"))
    return numbers.unionByName(addresses)


def _pick(values: tuple[str, ...], number: Column) -> Column:
    return F.get(F.array(*[F.lit(v) for v in values]), F.pmod(number, F.lit(len(values))).cast("int"))


def _syllables(letters: Column, script: str) -> Column:
    """One syllable for each hexadecimal digit."""
    return F.array_join(F.transform(F.split(letters, ""), lambda c: _pick(
        FAMILY_MIDDLES[script], F.conv(c, 16, 10).cast("long"))), "")


def _pieces(gap: Column, mention: Column) -> Column:
    """``(gap, mention, who, gender)``: what to replace and the text before it; a titled name
    gives its title to the gap and its given and family name apart."""
    kind = _kind(mention)
    words = F.split(mention, " ")
    title = F.get(words, 0)
    gender = F.when(F.regexp_replace(title, "\\.$", "").isin(*FEMALE_TITLES), "female").otherwise("male")

    def piece(before: Column, value: Column, who: Column) -> Column:
        return F.struct(before.alias("gap"), value.alias("mention"), who.alias("who"), F.when(kind == "name", gender).alias("gender"))

    def named(before: Column, part: Column, value: Column) -> Column:
        return piece(before, value, F.struct(part.alias("kind"), F.lower(value).alias("name")))

    titled = F.concat(gap, title, F.lit(" "))
    return (F.when(mention.isNull() | (kind != "name"), F.array(
        piece(gap, mention, F.when(kind != "word", identity(mention)))))
        .when(F.size(words) > 2, F.array(named(titled, gender, F.get(words, 1)), named(F.lit(" "), F.lit("family"), F.get(words, 2))))
        .otherwise(F.array(named(titled, F.lit("family"), F.get(words, 1)))))


def _name(who: Column, part, more: Column) -> Column:
    def named(script: str) -> Column:
        given = F.when(who["kind"] == "female", _pick(FEMALE_NAMES[script], part(0))).otherwise(_pick(MALE_NAMES[script], part(0)))
        family = F.concat(_pick(FAMILY_STARTS[script], part(1)), _pick(FAMILY_MIDDLES[script], part(2)),
                          _pick(FAMILY_MIDDLES[script], part(3)), _syllables(more, script), _pick(FAMILY_ENDS[script], part(4)))
        return F.when(who["kind"] == "family", family).otherwise(F.concat(given, _syllables(more, script)))

    return F.when(who["name"].rlike("\\p{IsCyrillic}"), named("cyrillic")).otherwise(named("latin"))


def draw(who: Column, key: str, attempt: Column) -> Column:
    """The name or mail address that an identity draws at an attempt."""
    seed = F.sha2(F.concat_ws("\x1f", F.lit(key), who["kind"], who["name"], attempt.cast("string")), 256)

    def part(i: int) -> Column:
        return F.conv(F.substring(seed, 1 + 6 * i, 6), 16, 10).cast("long")

    mail = F.concat(F.translate(F.substring(seed, F.lit(1), attempt + 12), "0123456789", "ghijklmnop"), F.lit("@example.org"))
    return F.when(who["kind"] == "email", mail).otherwise(_name(who, part, F.substring(seed, F.lit(31), attempt)))


def draw_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``(who, surrogate)`` for distinct identities of names and mail addresses, without collisions."""
    real = entities.select(F.struct(F.col("who.kind").alias("kind"), F.col("who.name").alias("name")).alias("_real"))
    drawn = entities.withColumn("attempt", F.lit(0))
    while True:
        drawn = drawn.select("who", "attempt", draw(F.col("who"), key, F.col("attempt")).alias("surrogate")).checkpoint()
        value = F.struct(F.col("who.kind").alias("kind"), F.lower("surrogate").alias("name"))
        # Keeping its place goes to the earliest attempt, so a settled surrogate stays.
        first = drawn.groupBy(value.alias("_value")).agg(
            F.min(F.struct("attempt", "who"))["who"].alias("_first"), F.count(F.lit(1)).alias("times"))
        taken = first.join(real, F.col("_value") == F.col("_real"), "left").where(
            (F.col("times") > 1) | F.col("_real").isNotNull()).select(
            "_value", F.when(F.col("_real").isNull(), F.col("_first")).alias("_first"), F.lit(True).alias("taken"))
        if taken.isEmpty():
            return drawn.select("who", "surrogate")
        drawn = drawn.join(taken, value == F.col("_value"), "left").select("who", F.when(
            F.col("taken") & ~F.col("who").eqNullSafe(F.col("_first")), F.col("attempt") + 1).otherwise(
            F.col("attempt")).alias("attempt"))


def _render(mention: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate in the format of the mention: digits go where digits stood."""
    filled = F.aggregate(
        F.split(mention, ""), F.struct(F.lit("").alias("text"), F.lit(0).alias("used")),
        lambda done, c: F.when(c.rlike("[0-9]"), F.struct(
            F.concat(done["text"], F.substring(surrogate, done["used"] + 1, F.lit(1))).alias("text"),
            (done["used"] + 1).alias("used"))).otherwise(F.struct(
                F.concat(done["text"], c).alias("text"), done["used"].alias("used"))))["text"]
    return F.when(kind.isin(*DIGIT_KINDS), filled).otherwise(surrogate)


def follow_people(mentions: DataFrame) -> DataFrame:
    """``mentions`` with an identity for each untitled word that is the surname of a person titled in
    the same text, and for the given name before it."""
    people = mentions.where("who.kind = 'family'").groupBy(F.col("key").alias("_key"), F.col("who.name").alias("_name")).agg(
        F.min("gender").alias("known"))
    met = mentions.join(people, (F.col("key") == F.col("_key")) & (F.lower("mention") == F.col("_name")) & F.col("who").isNull(), "left")
    following = Window.partitionBy("key").orderBy("at", "nth")
    met = met.withColumn("next", F.when(F.lead("gap").over(following) == " ", F.lead("known").over(following)))
    word = F.lower("mention")
    given = F.col("next").isNotNull() & F.col("mention").isNotNull() & ~word.isin(*STOP_WORDS)
    return met.select("key", "at", "nth", "gap", "mention", F.coalesce("who", F.when(
        F.col("known").isNotNull(), F.struct(F.lit("family").alias("kind"), word.alias("name"))).when(
        given, F.struct(F.col("next").alias("kind"), word.alias("name")))).alias("who"))


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """``(row, text, n_replaced)``: the text with surrogates; ``row`` holds all
    columns of the document but the text."""
    others = [c for c in docs.columns if c != "text"]
    keyed = docs.select(F.struct(*others).alias("row"), "text", F.coalesce(F.when(
        F.col("text").rlike("[0-9@]|\\p{Lu}\\p{L}+\\.? \\p{Lu}"), F.col("text").rlike(ANY)), F.lit(False)).alias("private"))
    plain = keyed.where("not private").select("row", "text", F.lit(0).alias("n_replaced"))
    private = keyed.where("private").withColumn("key", text_key(F.col("text")))
    # Other capitalised words matter only beside a titled name.
    pattern = F.when(F.col("text").rlike(PATTERNS["name"]), F.lit(ANY_OR_CAPITAL)).otherwise(F.lit(ANY))
    mentions = follow_people(private.dropDuplicates(["key"]).select("key", F.posexplode(F.arrays_zip(
        F.split("text", pattern, -1).alias("gap"), F.regexp_extract_all("text", pattern, F.lit(0)).alias("mention"))).alias("at", "part")).select(
        "key", "at", F.posexplode(_pieces(F.col("part.gap"), F.col("part.mention"))).alias("nth", "piece")).select(
        "key", "at", "nth", "piece.*").checkpoint()).checkpoint()
    entities = mentions.where("who is not null").select("who").distinct()
    drawn = draw_surrogates(entities.where(F.col("who.kind").isin("email", "family", "male", "female")), key)
    surrogates = drawn.unionByName(permute_numbers(entities, key)).select(F.col("who").alias("_who"), "surrogate")
    written = mentions.join(surrogates, F.col("who") == F.col("_who"), "left").select("key", F.struct("at", "nth", F.concat("gap", F.coalesce(
        _render(F.col("mention"), F.col("who.kind"), F.col("surrogate")), "mention", F.lit(""))).alias("text"),
        F.when(F.col("who").isNotNull(), F.col("at")).alias("replaced")).alias("part"))
    texts = written.groupBy(F.col("key").alias("_key")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("part")), lambda p: p.text), "").alias("new_text"),
        F.size(F.collect_set("part.replaced")).alias("n_replaced"))
    changed = private.select("row", "key").join(texts, F.col("key") == F.col("_key")).select(
        "row", F.col("new_text").alias("text"), "n_replaced")
    return changed.unionByName(plain)
