"""Replace personal data and secrets by keyed surrogates of the same type and format.

Everything is column expressions and joins. Each entity is reduced to a canonical form (a phone
number to its digits, an address to lower case), from which a secret key derives the surrogate.
So one person's number gets the same surrogate in every document and notation. A person's
family name has a surrogate of its own, which "Mr John Smith" and "Mr Smith" share. Surrogates
of all entities are compared over the whole table: where two entities would share one, or a
surrogate is itself someone's entity, another is derived until all differ.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.session import materialize

_TITLES = {
    "female": "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|госпожа",
    "male": "Mr|Herr|Monsieur|Señor|Sr|господин",
}
_KEYWORDS = "(?i:password|passwd|secret|token|api_key)"
_NAME = r"\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?"
#: What is found, in the order in which types are tried at each place.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[\w-][\w.-]*\.\p{L}{2,}",
    "secret": rf"\b{_KEYWORDS}[\"']?\s?[=:]\s?[\"']?[^\s\"']{{6,}}|\b(?:AKIA|ASIA)[0-9A-Z]{{16}}\b|\b[0-9a-fA-F]{{40}}\b",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)",
    "card": r"(?<![\d-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\d-])",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?<![\w.+])(?:\+\d{1,3}[ .-]?|\d[ .-])?(?:\(\d{2,5}\)|\d{2,5})[ .-]\d{3,4}(?:[ .-]\d{2,4}){1,2}(?![\w-]|\.\d)|(?<!\w)\+\d{8,15}(?!\w)",
    "person": rf"\b(?:{_TITLES['female']}|{_TITLES['male']})\.? {_NAME}(?: {_NAME})?",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: A text without a digit, an @, a keyword or one of these holds no entity; that is cheap to see.
_HINTS = "Mr Ms Miss Frau Madame Mme Herr Monsieur Señor Sr госпо".split()

_GIVEN = {
    "female": "Anna Clara Elena Emma Julia Laura Lena Lucia Maria Marta Nina Nora Olga Paula Sara Vera",
    "male": "Adam Bruno Daniel David Emil Felix Hugo Jonas Leon Lucas Marco Martin Oscar Paul Simon Victor",
}
_GIVEN_CYRILLIC = {"female": "Анна Вера Елена Мария Нина Ольга Софья Юлия", "male": "Антон Борис Виктор Иван Олег Павел Роман Юрий"}
_SYLLABLES = "ba be do du fa fe ga go ka ki la lo ma mi na no pa po ra ri sa so ta ti va ve wa wi za zo ha he"
_SYLLABLES_CYRILLIC = "ба бе во ву га го да де жа зо ка ко ла ли ма мо на но па по ра ро са со та ти фа хо ша шо чу ми"


def _type_of(entity: Column) -> Column:
    kinds = [F.when(entity.rlike(f"^(?:{p})$"), F.lit(kind)) for kind, p in PATTERNS.items()]
    return F.coalesce(*kinds, F.lit("person"))


def _canonical(kind: Column, entity: Column) -> Column:
    digits = F.regexp_replace(entity, r"\D", "")
    gender = F.when(entity.rlike(rf"^(?:{_TITLES['female']})\b"), "female ").otherwise("male ")
    return (
        F.when(kind.isin("card", "ssn", "phone"), digits)
        .when(kind == "email", F.lower(entity))
        .when(kind == "person", F.concat(gender, F.regexp_replace(entity, r"^\S+ ", "")))
        .otherwise(entity)
    )


def _draw(digest: Column, place: Column, choices: int) -> Column:
    """A number below ``choices`` from the digest, another one for each place up to 60."""
    return F.conv(F.substr(digest, F.pmod(place, F.lit(60)) * 2 + 1, F.lit(6)), 16, 10).cast("long") % choices


def _pick(words: str, number: Column) -> Column:
    return F.split_part(F.lit(words), F.lit(" "), (number + 1).cast("int"))


def _like(text: Column, digest: Column) -> Column:
    """Each digit, small and capital letter becomes another of its kind; a hexadecimal text stays one."""
    hexadecimal = text.rlike("^[0-9a-fA-F]+$")

    def letter(c: Column, i: Column) -> Column:
        small = F.when(hexadecimal, F.char(_draw(digest, i, 6) + 97)).otherwise(F.char(_draw(digest, i, 26) + 97))
        return (
            F.when(c.rlike("[0-9]"), _draw(digest, i, 10).cast("string"))
            .when(c.rlike("[a-z]"), small)
            .when(c.rlike("[A-Z]"), F.upper(small))
            .when(c.rlike(r"\p{IsCyrillic}"), F.when(c.rlike(r"\p{Lu}"), F.upper(_pick("а б в г д е и к", _draw(digest, i, 8)))).otherwise(_pick("а б в г д е и к", _draw(digest, i, 8))))
            .when(c.rlike(r"\p{L}"), F.char(_draw(digest, i, 26) + F.when(c.rlike(r"\p{Lu}"), 65).otherwise(97)))
            .otherwise(c)
        )

    return F.array_join(F.transform(F.split(text, ""), letter), "")


def _digits(text: Column, digest: Column, kept: int) -> Column:
    """Other digits of the same number; the first ``kept`` stay, and no zero follows them."""
    return F.array_join(
        F.transform(
            F.split(text, ""),
            lambda c, i: F.when(i < kept, c).when(i == kept, (_draw(digest, i, 8) + 2).cast("string")).otherwise(_draw(digest, i, 10).cast("string")),
        ),
        "",
    )


def _check_digit_fixed(card: Column, original: Column) -> Column:
    """Give a card number a last digit that fits its checksum."""

    def total(number: Column) -> Column:
        digits = F.transform(F.reverse(F.split(number, "")), lambda c, i: c.cast("int") * F.when(i % 2 == 1, 2).otherwise(1))
        return F.aggregate(digits, F.lit(0), lambda s, d: s + F.floor(d / 10).cast("int") + d % 10)

    body = F.substr(card, F.lit(1), F.length(card) - 1)
    check = F.pmod(10 - total(F.concat(body, F.lit("0"))) % 10, F.lit(10)).cast("string")
    return F.when(total(original) % 10 == 0, F.concat(body, check)).otherwise(card)


def _digest(key: str, kind: Column | str, attempt: Column, canonical: Column) -> Column:
    kind = F.lit(kind) if isinstance(kind, str) else kind
    return F.sha2(F.concat_ws("\x1f", F.lit(key), kind, attempt.cast("string"), canonical), 512)


def _syllables(name: Column, digest: Column, places: range) -> Column:
    """A made up name in the script of another one."""
    made = [
        F.initcap(F.concat(*[_pick(syllables, _draw(digest, F.lit(3 * k), 32)) for k in places]))
        for syllables in (_SYLLABLES_CYRILLIC, _SYLLABLES)
    ]
    return F.when(name.rlike(r"\p{IsCyrillic}"), made[0]).otherwise(made[1])


def _given(canonical: Column, attempt: Column, digest: Column) -> Column:
    """Another given name for "female Anna Muster", in the same script and of the same gender.

    Names run out in a large family, so from the second attempt on a made up name is joined to it.
    """

    def listed(names: dict[str, str]) -> Column:
        picked = {k: _pick(v, _draw(digest, F.lit(0), len(v.split()))) for k, v in names.items()}
        return F.when(canonical.startswith("female"), picked["female"]).otherwise(picked["male"])

    first = F.when(canonical.rlike(r"\p{IsCyrillic}"), listed(_GIVEN_CYRILLIC)).otherwise(listed(_GIVEN))
    return F.when(attempt > 0, F.concat_ws("-", first, _syllables(canonical, digest, range(5, 9)))).otherwise(first)


def _surrogate(kind: Column, canonical: Column, attempt: Column, digest: Column, key: str) -> Column:
    """The canonical form of the surrogate that an entity's digest gives.

    A person keeps the family name here; that is an entity of the kind ``family``.
    """
    local, domain = F.substring_index(canonical, "@", 1), F.substring_index(canonical, "@", -1)
    domain_digest = F.sha2(F.concat_ws("\x1f", F.lit(key), F.lit("domain"), domain), 512)
    host, end = F.regexp_extract(domain, r"^(.*)\.", 1), F.substring_index(domain, ".", -1)
    octets = F.concat_ws(".", *[(_draw(digest, F.lit(5 * i), 254) + 1).cast("string") for i in range(4)])
    label = F.regexp_extract(canonical, r"^(?:\w+[\"']?\s?[=:]\s?[\"']?|AKIA|ASIA)?", 0)
    return (
        F.when(kind == "email", F.concat(_like(local, digest), F.lit("@"), _like(host, domain_digest), F.lit("."), end))
        .when(kind == "ip", octets)
        .when(kind == "card", _check_digit_fixed(_digits(canonical, digest, 1), canonical))
        .when(kind == "phone", _digits(canonical, digest, 1))
        .when(kind == "ssn", _digits(canonical, digest, 0))
        .when(kind == "secret", F.concat(label, _like(F.substr(canonical, F.length(label) + 1), digest)))
        .when(kind == "family", _syllables(canonical, digest, range(1, 5)))
        .otherwise(F.concat_ws(" ", F.substring_index(canonical, " ", 1), _given(canonical, attempt, digest), _last(canonical)))
    )


def _in_format(kind: Column, entity: Column, surrogate: Column) -> Column:
    """Write the surrogate's digits into the entity's punctuation."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("next"))

    def step(done: Column, c: Column) -> Column:
        digit = c.rlike("[0-9]")
        return F.struct(
            F.concat(done["out"], F.when(digit, F.substr(surrogate, done["next"], F.lit(1))).otherwise(c)).alias("out"),
            (done["next"] + F.when(digit, 1).otherwise(0)).alias("next"),
        )

    written = F.aggregate(F.split(entity, ""), start, step, lambda done: done["out"])
    return F.when(kind.isin("card", "ssn", "phone"), written).otherwise(surrogate)


def _last(name: Column) -> Column:
    return F.substring_index(name, " ", -1)


def _keyed(found: DataFrame) -> DataFrame:
    """Add kind and canonical form to rows with an entity; persons become a family and, with a given name, a person."""
    kinds = found.withColumn("kind", _type_of(F.col("entity")))
    person = F.col("kind") == "person"
    families = kinds.where(person).withColumn("entity", _last(F.col("entity"))).withColumn("kind", F.lit("family"))
    rows = kinds.where(~person | F.col("entity").rlike(r" .* ")).union(families)
    return rows.withColumn("canonical", _canonical(F.col("kind"), F.col("entity"))).distinct()


def _entities(text: Column) -> Column:
    hinted = reduce(lambda a, b: a | b, [text.contains(word) for word in _HINTS], text.rlike(f"[0-9@]|{_KEYWORDS}"))
    return F.when(hinted, F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))


def _clashes(texts: DataFrame, key: str) -> DataFrame:
    """Entities (kind, canonical) whose first surrogate is taken, with the ``attempt`` that is free."""
    found = texts.select(F.explode(F.array_distinct(_entities(F.col("text")))).alias("entity")).distinct()
    known = materialize(_keyed(found).select("kind", "canonical").distinct(), "entities")
    drawn = known.select("kind", "canonical", F.lit(0).alias("attempt"))
    changed = None
    while True:
        kind, canonical, attempt = F.col("kind"), F.col("canonical"), F.col("attempt")
        drawn = drawn.withColumn("digest", _digest(key, kind, attempt, canonical))
        drawn = drawn.withColumn("surrogate", _surrogate(kind, canonical, attempt, F.col("digest"), key)).drop("digest")
        drawn = materialize(drawn, "surrogates")
        # Of all entities that share a surrogate, the least in order keeps it.
        first = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "canonical")).alias("first"), F.count(F.lit(1)).alias("n"))
        shared = drawn.join(first.where("n > 1"), ["kind", "surrogate"]).where(F.struct("attempt", "canonical") != F.col("first"))
        real = drawn.join(known.withColumnRenamed("canonical", "surrogate"), ["kind", "surrogate"], "left_semi")
        again = materialize(shared.select("kind", "canonical").union(real.select("kind", "canonical")).distinct(), "clashes")
        if again.isEmpty():
            return changed
        others = drawn.drop("surrogate").join(again, ["kind", "canonical"], "left_anti")
        moved = drawn.drop("surrogate").join(again, ["kind", "canonical"]).withColumn("attempt", F.col("attempt") + 1)
        drawn = materialize(others.union(moved.select(others.columns)), "attempts")
        changed = drawn.where("attempt > 0")


def replace_personal_data(documents: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """Replace e-mail and IP addresses, card, social security and phone numbers, secrets and titled names.

    Rows, columns and all other text stay as they are; null and empty texts too. Very long
    texts and words take time in proportion to their length. Names are found after a title only.
    Whoever has ``key`` can derive the surrogates again, so keep it secret.
    """
    text = F.col(f"`{text_column}`")
    changed = _clashes(documents.select(text.alias("text")), key)
    others = documents
    attempts = F.lit(None).cast("map<string,int>")
    if changed is not None:
        # Texts with a clashing entity get its attempt; they are few, found by their own hash.
        rows = documents.select(text.alias("text")).where(F.size(_entities(F.col("text"))) > 0).distinct()
        each = rows.select(F.xxhash64("text").alias("__key"), F.explode(_entities(F.col("text"))).alias("entity")).distinct()
        maps = _keyed(each).join(changed, ["kind", "canonical"]).groupBy("__key").agg(
            F.map_from_entries(F.collect_set(F.struct("entity", "attempt"))).alias("__attempts")
        )
        others = documents.join(maps, F.xxhash64(text) == F.col("__key"), "left")
        attempts = F.col("__attempts")

    def attempt(entity: Column) -> Column:
        return F.coalesce(F.element_at(attempts, entity), F.lit(0)) if changed is not None else F.lit(0)

    # Each step names what the next one uses several times, so that it is computed once.
    def typed(entity: Column) -> Column:
        return F.struct(entity.alias("entity"), _type_of(entity).alias("kind"), _last(entity).alias("family"), attempt(entity).alias("attempt"))

    def formed(x: Column) -> Column:
        family = F.when(x["kind"] == "person", _digest(key, "family", attempt(x["family"]), x["family"]))
        return F.struct(x.alias("x"), _canonical(x["kind"], x["entity"]).alias("canonical"), family.alias("of_family"))

    def digested(y: Column) -> Column:
        digest = _digest(key, y["x"]["kind"], y["x"]["attempt"], y["canonical"])
        return F.struct(y["x"].alias("x"), y["canonical"].alias("canonical"), y["of_family"].alias("of_family"), digest.alias("digest"))

    def drawn(z: Column) -> Column:
        x = z["x"]
        surrogate = _surrogate(x["kind"], z["canonical"], x["attempt"], z["digest"], key)
        return F.struct(x.alias("x"), z["of_family"].alias("of_family"), surrogate.alias("surrogate"))

    def written(z: Column) -> Column:
        x = z["x"]
        given = F.when(x["entity"].rlike(r" .* "), F.split_part(z["surrogate"], F.lit(" "), F.lit(2)))
        name = F.concat_ws(" ", F.substring_index(x["entity"], " ", 1), given, _syllables(x["family"], z["of_family"], range(1, 5)))
        return F.when(x["kind"] == "person", name).otherwise(_in_format(x["kind"], x["entity"], z["surrogate"]))

    # The entities have a column of their own, so that each text is searched for them once.
    found = F.col("__found")
    between = F.split(text, ANY, -1)
    surrogates = reduce(F.transform, [typed, formed, digested, drawn, written], found)
    joined = F.array_join(
        F.flatten(F.zip_with(between, surrogates, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), ""
    )
    new = F.when(F.size(found) > 0, joined).otherwise(text)
    columns = [new.alias(c) if c == text_column else F.col(f"`{c}`") for c in documents.columns]
    return others.withColumn("__found", _entities(text)).select(*columns)
