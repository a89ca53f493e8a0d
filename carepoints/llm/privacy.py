"""Replace personal data by surrogates: keyed, consistent in type, and distinct.

Detected entities are e-mail addresses, telephone and card numbers, IP
addresses, passwords and access keys, and the people named after a title, wherever the same text names them. The same entity
gets the same surrogate in every document, and two entities never share one.
Surrogates keep the original's format: separators, letter case, a card's check
digit, a name's gender and script. Without the key they can't be traced back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepoints.session import stored

_SECRET = r"(?i:password|passwd|secret|token|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?"
_TITLES = {
    "man": "Mr Herr Señor Monsieur Господин господин".split(),
    "woman": "Mrs Ms Miss Frau Señora Madame Госпожа госпожа".split(),
    "person": "Dr Prof Professor Доктор доктор Профессор профессор".split(),
}
_DEGREES = rf"(?:(?:{'|'.join(_TITLES['person'])})\.? )*"
_NAME_WORD = r"\p{Lu}[\p{L}'’-]*\p{L}"
_NAME = rf"(?:\p{{Lu}}\. ?)*{_NAME_WORD}(?: (?:\p{{Lu}}\. )?{_NAME_WORD}){{0,2}}"

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

# Kind of entity -> (what stands before it and stays, the entity itself).
ENTITIES = {
    "secret": (_SECRET, r"[A-Za-z0-9+/_-]{8,}"),
    "access_key": (r"\bAKIA", r"[0-9A-Z]{16}\b"),
    "email": ("", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    "ip": ("", rf"\b{_OCTET}(?:\.{_OCTET}){{3}}\b"),
    "card": ("", r"\b\d(?:[ -]?\d){12,18}\b"),
    "phone": ("", r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|\b\d{3}[ .-]\d{3}[ .-]\d{4})\b|\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}\b|\b0\d{2,4}[ /-]\d{5,8}\b"),
    **{kind: (rf"(?<!\p{{L}})(?:{'|'.join(titles)})\.? {_DEGREES}", _NAME) for kind, titles in _TITLES.items()},
}
_ANY = "|".join(f"(?:{before}(?:{entity}))" for before, entity in ENTITIES.values())
_TITLED = rf"(?:{'|'.join(ENTITIES[kind][0] for kind in _TITLES)})({_NAME})"

# Given names by (kind, script), and syllables that surnames are made of.
_GIVEN = {
    ("man", "latin"): "Adam Bruno Carl David Emil Felix Hugo Ivan Jonas Leon Martin Noel Oscar Paul Simon Victor".split(),
    ("woman", "latin"): "Alice Bella Clara Diana Emma Flora Helen Irene Julia Laura Maria Nora Olivia Rosa Sara Vera".split(),
    ("person", "latin"): "Alex Andy Ariel Charlie Chris Jamie Jean Jess Kim Lee Morgan Nicky Robin Sam Sascha Toni".split(),
    ("man", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Никита Олег Павел Роман Семён Тимур".split(),
    ("woman", "cyrillic"): "Алла Вера Галина Дарья Елена Жанна Зоя Инна Кира Лидия Мария Нина Ольга Полина Раиса Софья".split(),
    ("person", "cyrillic"): "Саша Женя Валя Слава Шура Вася".split(),
}
_SYLLABLES = {
    "latin": "bar den fel gor hal kam lin mor nes pol rad sen tar vel win zor".split(),
    "cyrillic": "бар ден фел гор хал кам лин мор нес пол рад сен тар вел вин зор".split(),
}
# Rounds in which entities look for a surrogate that is nobody else's.
_ATTEMPTS = 12
# What made-up given names end in.
_GIVEN_ENDS = {
    ("man", "latin"): "o", ("woman", "latin"): "a", ("person", "latin"): "y",
    ("man", "cyrillic"): "", ("woman", "cyrillic"): "а", ("person", "cyrillic"): "и",
}


def _may_be_private(text: Column) -> Column:
    """A quick test that every text with an entity passes: most texts have no digit, sign, key or title at all."""
    found = text.rlike("[0-9@=:]") | text.contains("AKIA")
    for title in sum(_TITLES.values(), []):
        found = found | text.contains(title)
    return found


def _pattern(text: Column) -> Column:
    """What to look for in a text: every entity, and the people it names after a title wherever else they are named."""
    names = F.array_distinct(F.regexp_extract_all(text, F.lit(_TITLED), F.lit(1)))
    surnames = F.transform(names, lambda name: F.substring_index(name, " ", -1))
    either = F.replace(F.array_join(F.array_union(names, surnames), "|"), F.lit("."), F.lit("\\."))
    again = F.concat(F.lit(r"|(?<!\p{L})(?:"), either, F.lit(r")(?!\p{L})"))
    return F.concat(F.lit(_ANY), F.when(F.size(names) > 0, again).otherwise(""))


def _with_gender(mentions: DataFrame) -> DataFrame:
    """People named without a gender take that of the same name in the same text, or else in any text."""
    known = mentions.where(F.col("kind").isin("man", "woman"))
    here = known.groupBy("text_key", "value").agg(F.min("kind").alias("kind_here"))
    anywhere = known.groupBy("value").agg(F.min("kind").alias("kind_anywhere"))
    kind = F.when(F.col("kind") == "person", F.coalesce("kind_here", "kind_anywhere", "kind")).otherwise(F.col("kind"))
    joined = mentions.join(here, ["text_key", "value"], "left").join(anywhere, "value", "left")
    return joined.withColumn("kind", kind).select(mentions.columns)


def _kind(surface: Column) -> Column:
    kind = F.lit("person")
    for name, (before, entity) in reversed(ENTITIES.items()):
        kind = F.when(surface.rlike(f"^(?:{before}(?:{entity}))$"), name).otherwise(kind)
    return kind


def _before(kind: Column, surface: Column) -> Column:
    """The part of a mention that stays as it is."""
    out = F.lit("")
    for name, (before, _) in ENTITIES.items():
        if before:
            out = F.when(kind == name, F.regexp_extract(surface, f"^{before}", 0)).otherwise(out)
    return out


def _canonical(kind: Column, value: Column) -> Column:
    """One spelling for all spellings of an entity."""
    digits = F.regexp_replace(value, r"\D", "")
    return F.when(kind.isin("card", "phone"), digits).when(kind == "email", F.lower(value)).otherwise(value)


def _byte(stream: Column, i: Column | int) -> Column:
    """The i-th byte, from 0, of a digest in hexadecimal."""
    start = (F.lit(i) if isinstance(i, int) else i) % 64 * 2 + 1
    return F.conv(F.substring(stream, start, F.lit(2)), 16, 10).cast("int")


def _pick(choices: list[str], number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, choices)), number % len(choices) + 1)


def _scrambled(text: Column, stream: Column) -> Column:
    """Every digit and letter replaced by another of its kind; hexadecimal text stays hexadecimal."""
    letters = F.when(text.rlike("^[0-9a-f]+$"), "abcdef").otherwise("abcdefghijklmnopqrstuvwxyz")

    def char(c: Column, i: Column) -> Column:
        letter = F.substring(letters, _byte(stream, i) % F.length(letters) + 1, F.lit(1))
        digit = (_byte(stream, i) % 10).cast("string")
        return F.when(c.rlike("[0-9]"), digit).when(c.rlike("[a-z]"), letter).when(c.rlike("[A-Z]"), F.upper(letter)).otherwise(c)

    return F.array_join(F.transform(F.split(text, ""), char), "")


def _check_digit(digits: Column) -> Column:
    """The digit that makes a card number valid after ``digits``."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(i % 2 == 0, doubled).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)
    return ((10 - total % 10) % 10).cast("string")


def _is_card(number: Column) -> Column:
    """Whether a number has the check digit of a payment card; orders, books and other goods have long numbers too."""
    digits = F.regexp_replace(number, r"\D", "")
    return F.right(digits, F.lit(1)) == _check_digit(F.left(digits, F.length(digits) - 1))


def _moved(high: Column, low: Column, highs: Column, lows: Column, salt: Column) -> Column:
    """Another pair of numbers below ``highs`` and ``lows``. No two pairs move to the same one, and none stays.

    The pair is mixed in four keyed rounds, put one further, and mixed back.
    """

    def mixed(x: Column, step: Column) -> Column:
        digest = F.sha2(F.concat_ws("\x00", salt, step.cast("string"), x.cast("string")), 256)
        return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")

    def step(pair: Column, i: Column) -> Column:
        turn = F.when(i < 4, i).otherwise(8 - i)
        sign = F.when(i < 4, 1).otherwise(-1)
        upper = F.struct(F.pmod(pair["high"] + sign * mixed(pair["low"], turn), highs).alias("high"), pair["low"].alias("low"))
        lower = F.struct(pair["high"].alias("high"), F.pmod(pair["low"] + sign * mixed(pair["high"], turn), lows).alias("low"))
        carry = (pair["low"] + 1 == lows).cast("long")
        further = F.struct(F.pmod(pair["high"] + carry, highs).alias("high"), F.pmod(pair["low"] + 1, lows).alias("low"))
        return F.when(i == 4, further).when(turn % 2 == 0, upper).otherwise(lower)

    start = F.struct(high.cast("long").alias("high"), low.cast("long").alias("low"))
    return F.aggregate(F.array(*map(F.lit, range(9))), start, step)


def _moved_digits(digits: Column, salt: Column) -> Column:
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    high = F.coalesce(F.left(digits, half).try_cast("long"), F.lit(0))
    pair = _moved(high, F.right(digits, rest), F.pow(F.lit(10), half).cast("long"), F.pow(F.lit(10), rest).cast("long"), salt)
    return F.concat(F.when(half > 0, F.lpad(pair["high"].cast("string"), half, F.lit("0"))).otherwise(""), F.lpad(pair["low"].cast("string"), rest, F.lit("0")))


def _format(kind: Column, canonical: Column) -> Column:
    """What an entity of fixed length shares with its surrogates; NULL for other kinds, whose surrogates can grow."""
    length = F.length(canonical).cast("string")
    return F.when(kind == "ip", "ip").when(kind.isin("card", "phone"), F.concat_ws(" ", kind, length, F.left(canonical, F.lit(1))))


def _permuted(kind: Column, canonical: Column, key: str) -> Column:
    """A surrogate for an entity of a format that is nearly full: the format's entities change places."""
    salt = F.concat_ws("\x00", F.lit(key), _format(kind, canonical))
    octets = F.transform(F.split(canonical, r"\."), lambda x: x.try_cast("long"))
    pair = _moved(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], F.lit(65536), F.lit(65536), salt)
    ip = F.concat_ws(".", F.floor(pair["high"] / 256), pair["high"] % 256, F.floor(pair["low"] / 256), pair["low"] % 256)
    first, tail = F.left(canonical, F.lit(1)), F.expr("substring(canonical, 2)")
    card = F.concat(first, _moved_digits(F.left(tail, F.length(tail) - 1), salt))
    return F.when(kind == "ip", ip).when(kind == "card", F.concat(card, _check_digit(card))).otherwise(F.concat(first, _moved_digits(tail, salt)))


def _made_up(script: str, stream: Column, syllables: Column) -> Column:
    """A name of so many syllables."""
    parts = F.transform(F.sequence(F.lit(0), syllables - 1), lambda i: _pick(_SYLLABLES[script], _byte(stream, i)))
    return F.initcap(F.array_join(parts, ""))


def _surrogate(kind: Column, canonical: Column, attempt: Column, key: str) -> Column:
    def stream(of: Column) -> Column:
        return F.sha2(F.concat_ws("\x00", F.lit(key), of, attempt.cast("string")), 512)

    own = stream(F.concat_ws("\x00", kind, canonical))
    user, host = F.substring_index(canonical, "@", 1), F.substring_index(canonical, "@", -1)
    email = F.concat(_scrambled(user, own), F.lit("@m"), F.substring(stream(host), 1, 8), F.lit(".example.org"))
    # Addresses from 240.0.0.0 on are reserved and lead nowhere.
    ip = F.concat_ws(".", 240 + _byte(own, 0) % 15, _byte(own, 1), _byte(own, 2), _byte(own, 3))
    head = F.concat(F.substring(canonical, 1, 1), _scrambled(F.expr("substring(canonical, 2, length(canonical) - 2)"), own))
    card = F.concat(head, _check_digit(head))
    phone = F.concat(F.substring(canonical, 1, 1), _scrambled(F.expr("substring(canonical, 2)"), own))
    # Names grow by a syllable with each attempt, so there are always enough of them.
    cyrillic = canonical.rlike(r"\p{IsCyrillic}")
    ending = F.when(canonical.rlike("(?:[оеё]в|ин|ий)$"), "ов").when(canonical.rlike("(?:[оеё]ва|ина|ая)$"), "ова").otherwise("енко")
    name = F.when(cyrillic, F.concat(_made_up("cyrillic", own, 5 + attempt), ending)).otherwise(_made_up("latin", own, 5 + attempt))
    for (gender, script), given in _GIVEN.items():
        made_up = F.concat(_made_up(script, own, 1 + attempt), F.lit(_GIVEN_ENDS[gender, script]))
        first = F.when(attempt == 0, _pick(given, _byte(own, 0))).otherwise(made_up)
        name = F.when((kind == gender) & (cyrillic == F.lit(script == "cyrillic")), first).otherwise(name)
    return (
        F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "card", card).when(kind == "phone", phone)
        .when(kind.isin("surname", *_TITLES), name)
        .otherwise(F.concat(_scrambled(canonical, own), F.left(own, attempt)))
    )


def _in_format(surface: Column, digits: Column) -> Column:
    """``surface`` with its digits replaced, in order, by ``digits``."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))

    def step(state: Column, c: Column) -> Column:
        digit = c.rlike("[0-9]")
        text = F.concat(state["text"], F.when(digit, F.substring(digits, state["next"], F.lit(1))).otherwise(c))
        return F.struct(text.alias("text"), (state["next"] + digit.cast("int")).alias("next"))

    return F.aggregate(F.split(surface, ""), start, step, lambda s: s["text"])


def _words(kind: Column, before: Column, value: Column) -> Column:
    """The parts of a mention with surrogates of their own: a name's given name and surname, or the whole entity."""

    def part(kind: Column, before: Column, value: Column) -> Column:
        return F.struct(kind.alias("kind"), before.alias("before"), value.alias("value"))

    surname = F.lit("surname")
    given = part(kind, before, F.substring_index(value, " ", 1))
    both = F.array(given, part(surname, F.lit(" "), F.substring_index(value, " ", -1)))
    return (
        F.when(~kind.isin(*_TITLES), F.array(part(kind, before, value)))
        .when(value.contains(" "), both).otherwise(F.array(part(surname, before, value)))
    )


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(kind, canonical, surrogate) for distinct (kind, canonical), with no surrogate used twice or equal to a real entity.

    Of entities that clash, the first keeps its surrogate and the others try again. Names, addresses and secrets grow until each has its
    own. Numbers keep their length. Where the corpus has so many of a format that some find nothing free, all numbers of
    that format change places by a keyed permutation: each still has its own surrogate, which may be another's real number.
    """
    found = stored(entities.withColumn("attempt", F.lit(0)), "entities")
    tasks, attempt = int(entities.sparkSession.conf.get("spark.sql.shuffle.partitions")), 0
    while True:
        attempt += 1
        named = stored(
            found.repartition(tasks, "canonical").withColumn("surrogate", _surrogate(F.col("kind"), F.col("canonical"), F.col("attempt"), key)), "surrogates"
        )
        owners = named.groupBy("kind", "surrogate").agg(F.min("canonical").alias("owner"), F.count(F.lit(1)).alias("n"))
        shared = owners.where("n > 1").drop("n")
        real = found.select("kind", F.col("canonical").alias("surrogate"), F.lit(True).alias("is_real"))
        clash = (F.col("owner") != F.col("canonical")) | F.col("is_real")
        checked = named.join(shared, ["kind", "surrogate"], "left").join(real, ["kind", "surrogate"], "left")
        checked = stored(checked.withColumn("clash", F.coalesce(clash, F.lit(False))), "checked-surrogates")
        if checked.where("clash").isEmpty():
            return named.select("kind", "canonical", "surrogate")
        form = _format(F.col("kind"), F.col("canonical"))
        if attempt >= _ATTEMPTS and checked.where(F.col("clash") & form.isNull()).isEmpty():
            full = checked.where("clash").select(form.alias("format")).dropna().distinct().withColumn("is_full", F.lit(True))
            moved = F.when(F.col("is_full"), _permuted(F.col("kind"), F.col("canonical"), key)).otherwise(F.col("surrogate"))
            return named.withColumn("format", form).join(full, "format", "left").select("kind", "canonical", moved.alias("surrogate"))
        found = checked.select("kind", "canonical", (F.col("attempt") + F.col("clash").cast("int")).alias("attempt"))
    raise ValueError("some entities are too short to have surrogates of their own")


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, text with surrogates, n_entities.

    Only documents with an entity are shuffled, and equal texts are worked on
    once. An entity found in very many documents is one row that they join.
    NULL and empty texts are returned as they are, repeated rows are treated
    alike, other columns are ignored, and an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    private = F.coalesce(_may_be_private(F.col("text")) & F.col("text").rlike(_ANY), F.lit(False))
    marked = rows.where(private).withColumn("text_key", F.md5("text")).withColumn("pattern", _pattern(F.col("text")))
    mentions = (
        marked.select("text_key", F.posexplode(F.regexp_extract_all("text", "pattern", F.lit(0))).alias("at", "surface"))
        .groupBy("text_key", "at").agg(F.min("surface").alias("surface"))
        .withColumn("kind", _kind(F.col("surface")))
        .withColumn("before", _before(F.col("kind"), F.col("surface")))
        .withColumn("value", F.expr("substring(surface, length(before) + 1)"))
        .withColumn("kind", F.when((F.col("kind") == "card") & ~_is_card(F.col("value")), "other").otherwise(F.col("kind")))
    )
    mentions = (
        _with_gender(stored(mentions, "surfaces"))
        .select("text_key", "at", F.posexplode(_words(F.col("kind"), F.col("before"), F.col("value"))).alias("nth", "word"))
        .select("text_key", "at", "nth", "word.*")
        .withColumn("canonical", _canonical(F.col("kind"), F.col("value")))
    )
    mentions = stored(mentions, "mentions")
    other = F.col("kind") == "other"
    named = surrogates(mentions.where(~other).select("kind", "canonical").distinct(), key)
    fresh = F.when(other, F.col("value")).when(F.col("kind").isin("card", "phone"), _in_format(F.col("value"), F.col("surrogate"))).otherwise(F.col("surrogate"))
    replaced = (
        mentions.join(named, ["kind", "canonical"], "left")
        .select("text_key", "at", other.alias("other"), F.struct("nth", F.concat("before", fresh).alias("text")).alias("word"))
        .groupBy("text_key", "at", "other").agg(F.array_join(F.array_sort(F.collect_list("word"))["text"], "").alias("text"))
        .select("text_key", F.struct("at", "text", "other").alias("part"))
        .groupBy("text_key").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    )
    gaps = F.split("text", F.col("pattern"), -1)
    rebuilt = F.array_join(F.zip_with(gaps, "parts", lambda gap, part: F.concat(gap, F.coalesce(part["text"], F.lit("")))), "")
    changed = marked.join(replaced, "text_key").select("id", rebuilt.alias("text"), F.size(F.filter("parts", lambda part: ~part["other"])).alias("n_entities"))
    same = rows.where(~private).withColumn("n_entities", F.lit(0))
    return same.unionByName(changed).withColumnRenamed("id", id_col).withColumnRenamed("text", text_col)
