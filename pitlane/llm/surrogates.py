"""Replacing personal data with surrogates of the same kind and look.

A surrogate follows from a secret key and the original alone, so all mentions of
a person, address or number get the same one in every document. Names keep
their gender and script, numbers their punctuation and check digit. Surrogates
that two originals share, or that some original has, are drawn again, so
different originals stay different.
"""

from __future__ import annotations

import hashlib
import hmac
import ipaddress
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.tables import read_table, saved

# Titles before a name, by the gender that they state.
MALE_TITLES = ("Mr", "Sir", "Lord", "Herr", "Monsieur", "Señor", "Sr", "Don", "Господин")
FEMALE_TITLES = (
    "Mrs", "Ms", "Miss", "Lady", "Dame", "Frau", "Madame", "Mme", "Mademoiselle", "Señora", "Sra", "Doña", "Госпожа",
)
OTHER_TITLES = ("Dr", "Doctor", "Prof", "Professor", "Rev", "Docteur", "Maître", "Доктор", "Профессор")
# Words that a name follows.
INTRODUCTIONS = (
    "y name is", "ein Name ist", "ch heiße", "e m'appelle", "e llamo", "i nombre es", "еня зовут", "Signed by", "signed by",
)
# Common given names. One of these begins a person's name if another name follows.
COMMON_NAMES = {
    "m": (
        "Alexander Andreas Andrew Anthony Antonio Brian Carlos Charles Christian Christopher Daniel David Donald Edward Eric "
        "François Frank George Hans Heinrich Henry Jacques James Jean John José Joseph Juan Jürgen Karl Kevin Klaus Luis Louis "
        "Manuel Matthew Michael Michel Miguel Nicolas Patrick Paul Pedro Peter Philippe Pierre Richard Robert Ronald Stefan "
        "Stephen Steven Thomas Timothy Walter William Wolfgang Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей"
    ).split(),
    "f": (
        "Alice Amanda Ana Andrea Angela Anna Anne Barbara Brigitte Carmen Catherine Christine Claudia Deborah Elizabeth Emily "
        "Françoise Helen Helga Ingrid Isabel Isabelle Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria "
        "María Marie Martina Mary Michelle Monika Nancy Nathalie Patricia Petra Rebecca Sabine Sandra Sarah Sophie Susan Sylvie "
        "Ursula Анна Елена Екатерина Ирина Мария Наталья Ольга Татьяна"
    ).split(),
}
# Given names by gender and script, and endings of made-up ones for when these are taken.
GIVEN_NAMES = {
    ("m", "latin"): ("Adam", "Bruno", "Daniel", "Felix", "Hugo", "Leon", "Martin", "Oscar", "Simon", "Victor"),
    ("f", "latin"): ("Alice", "Clara", "Diana", "Emma", "Julia", "Laura", "Maria", "Nora", "Sara", "Vera"),
    ("m", "cyrillic"): ("Антон", "Борис", "Виктор", "Иван", "Максим", "Олег", "Павел", "Роман"),
    ("f", "cyrillic"): ("Анна", "Вера", "Дарья", "Елена", "Мария", "Нина", "Ольга", "София"),
    ("n", "latin"): ("Alex", "Charlie", "Jamie", "Kim", "Robin", "Sasha"),
    ("n", "cyrillic"): ("Валя", "Женя", "Саша", "Шура"),
}
GIVEN_ENDINGS = {
    ("m", "latin"): "bert", ("f", "latin"): "lina", ("m", "cyrillic"): "слав", ("f", "cyrillic"): "лина",
    ("n", "latin"): "en", ("n", "cyrillic"): "ен",
}
SYLLABLES = {
    "latin": ("ba", "den", "fer", "gol", "har", "kin", "lor", "mar", "nel", "pos", "rin", "sol", "tam", "ven", "wil", "zan"),
    "cyrillic": ("ба", "ден", "фер", "гол", "хар", "кин", "лор", "мар", "нел", "пос", "рин", "сол", "там", "вен", "вил", "зан"),
}

# Small words inside surnames.
PARTICLES = ("al", "bin", "da", "de", "del", "den", "der", "di", "dos", "du", "la", "le", "van", "von", "zu")

PART = re.compile(r"[^\W\d_]+")
# A word without the ending of a possessive.
WORD = re.compile(r"[^\W\d_]+(?:[-'’](?![sS]\b)[^\W\d_]+)*")
NUMBER = re.compile(
    r"(?<!\w)(?:"
    r"(?P<ip>\d{1,3}(?:\.\d{1,3}){3})"
    r"|(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}"
    r"|\(\d{3}\) ?\d{3}-\d{4}|\d{3}[.-]\d{3}[.-]\d{4})"
    r"|(?P<national>\d{3}-\d{2}-\d{4}|\d{8}-?[A-Z])"
    r"|(?P<account>\d(?:[ -]?\d){12,18})"
    r"|(?P<local>0\d{1,5}[ /-]\d{2,8}(?:[ -]\d{2,8}){0,4})"
    r")(?!\w)"
)
LETTERED = re.compile(
    r"(?<!\w)(?:(?P<iban>[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)"
    r"|(?P<national>[A-Z]{2} ?\d{2} ?\d{2} ?\d{2} ?[A-D]))(?!\w)"
)
IP6 = re.compile(r"(?<![\w:.])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])")
# House number and street, in the order of the language.
ADDRESS = re.compile(
    r"\b(?:\d{1,5}[a-z]? (?:[A-Z][a-z]+ ){1,3}(?:Street|Road|Avenue|Lane|Drive|Boulevard|Square|Court)"
    r"|[A-ZÄÖÜ][a-zäöüß]+(?:straße|strasse|gasse|allee|platz) \d{1,4}[a-z]?"
    r"|\d{1,4},? (?:rue|avenue|boulevard) (?:(?:de|du|des|la|le|les) ){0,2}[A-ZÀ-Þ][\w-]+"
    r"|(?:Calle|Avenida|Plaza) (?:(?:de|del|la|las|los) ){0,2}[A-ZÀ-Þ]\w+,? \d{1,4})\b"
)
STREET_WORDS = frozenset("Street Road Avenue Lane Drive Boulevard Square Court Calle Avenida Plaza".split())
STREET_ENDINGS = re.compile("(?:straße|strasse|gasse|allee|platz)$")
# Last letters of Spanish identity numbers, by the remainder of the number divided by 23.
DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"
CAPITALISED = re.compile(r"(?<!\w)[A-ZÀ-ÞА-ЯЁ][^\W\d_]+(?!\w)")
TITLES = {t: g for g, ts in (("m", MALE_TITLES), ("f", FEMALE_TITLES), ("n", OTHER_TITLES)) for t in ts}
GENDERS = {name: gender for gender, names in COMMON_NAMES.items() for name in names}
# The next name after a title or name, over initials and particles.
NAME = re.compile(
    rf"[^\S\n]+(?:(?:(?:[^\W\d_]\.)+|[^\W\d_]|{'|'.join(PARTICLES)})[^\S\n]+)*(?P<name>{WORD.pattern})"
)
LOCAL_CHARACTER = re.compile(r"[\w.+-]")
DOMAIN = re.compile(r"[\w-]+(?:\.[\w-]+)+")

NAME_KINDS = ("given_m", "given_f", "given_n", "surname")


def _introduced(text: str) -> Iterator[tuple[int, str, list[re.Match]]]:
    """(where names go on, gender, names so far) for each place in ``text`` that announces a person."""
    for match in CAPITALISED.finditer(text):
        word = match.group()
        if word in TITLES:
            yield match.end() + text.startswith(".", match.end()), TITLES[word], []
        elif word in GENDERS:
            yield match.end(), GENDERS[word], [match]
    for words in INTRODUCTIONS:
        at = text.find(words)
        while at >= 0:
            yield at + len(words), "n", []
            at = text.find(words, at + 1)


def find_names(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, name) of the names of people and of their other mentions in ``text``.

    A person is announced by a title, an introduction ("my name is") or a common given name
    with another name after it. Names are all capitalised words from there; the last one is
    the surname. Initials stay. A name counts as what it was at first, so that "Mr John" is
    the "Mr John Smith" before him. Names are given in title case.
    """
    first: dict[str, str] = {}
    titled: dict[int, str] = {}
    for at, gender, begun in sorted(_introduced(text), key=lambda place: (place[0], len(place[2]))):
        if begun and begun[0].start() in titled:
            continue
        names = [(match.start(), match.group()) for match in begun]
        while (match := NAME.match(text, at)) and len(match["name"]) > 1 and match["name"][0].isupper():
            if match["name"] in TITLES:
                break
            names.append((match.start("name"), match["name"].title()))
            at = match.end()
        if begun and len(names) == 1:
            continue
        if gender == "n" and len(names) > 1:
            gender = GENDERS.get(names[0][1], "n")
        for n, (start, name) in enumerate(names, 1):
            kind = "surname" if n == len(names) else f"given_{gender}"
            if first.get(name) in ("surname", f"given_{gender}"):
                kind = first[name]
            titled[start] = kind
            first.setdefault(name, kind)
    found = []
    for match in WORD.finditer(text) if first else ():
        # Of a compound that isn't a name itself, its parts may be.
        whole = match.group().title() in first
        for part in [match] if whole else PART.finditer(text, *match.span()):
            name = part.group().title()
            if name in first and part.group()[0].isupper():
                found.append((*part.span(), titled.get(part.start(), first[name]), name))
    return found


def iban_rest(iban: str) -> int:
    """The check sum of an IBAN; 1 if it's valid."""
    letters = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in letters[4:] + letters[:4])) % 97


def _valid(kind: str, text: str) -> bool:
    """Whether a text of the right look can be what it looks like."""
    digits = re.sub(r"\D", "", text)
    if kind == "iban":
        return iban_rest(text) == 1
    if kind == "local":
        return 9 <= len(digits) <= 12
    if kind == "national" and len(digits) == 8:
        return DNI_LETTERS[int(digits) % 23] == text[-1]
    if kind == "ip6":
        try:
            ipaddress.IPv6Address(text)
        except ValueError:
            return False
        return len(digits) > 0 and len(text) > 5
    return True


def find_entities(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, original) of all personal data, by start and without overlaps."""
    matches = [(m, m.lastgroup) for pattern in (NUMBER, LETTERED) for m in pattern.finditer(text)]
    matches += [(m, "address") for m in ADDRESS.finditer(text)]
    if text.count(":") > 1:
        matches += [(m, "ip6") for m in IP6.finditer(text)]
    found = [
        (m.start(), m.end(), "phone" if kind == "local" else kind, m.group())
        for m, kind in matches if _valid(kind, m.group())
    ]
    at = text.find("@")
    while at >= 0:
        start, domain = at, DOMAIN.match(text, at + 1)
        # Stops at the address before, so all steps together are no more than the text is long.
        while domain and start and LOCAL_CHARACTER.match(text, start - 1):
            start -= 1
        if domain and start < at:
            found.append((start, domain.end(), "email", text[start:domain.end()]))
        at = text.find("@", at + 1)
    found += find_names(text)
    found.sort(key=lambda f: (f[0], -f[1]))
    kept, end = [], 0
    for entity in found:
        if entity[0] >= end:
            kept.append(entity)
            end = entity[1]
    return kept


class Draw:
    """Keyed numbers for one original and attempt."""

    def __init__(self, key: bytes, kind: str, value: str, attempt: int):
        seed = hmac.digest(key, f"{kind}\0{value}\0{attempt}".encode(), "sha256")
        self.state = int.from_bytes(hashlib.shake_256(seed).digest(128), "big")

    def below(self, limit: int) -> int:
        self.state, value = divmod(self.state, limit)
        return value

    def like(self, text: str) -> str:
        """Other digits and letters of the same case and script in their places."""
        out = []
        for c in text:
            if c.isdecimal():
                out.append(str(self.below(10)))
            elif "a" <= c.lower() <= "z":
                out.append(chr(ord("a" if c.islower() else "A") + self.below(26)))
            elif "а" <= c.lower() <= "я":
                out.append(chr(ord("а" if c.islower() else "А") + self.below(32)))
            else:
                out.append(c)
        return "".join(out)


def luhn_sum(digits: str) -> int:
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10


def _street_part(draw: Draw, word: str) -> str:
    """Another number or name in an address; what says that it's a street stays."""
    if word.isdecimal():
        return str(1 + draw.below(9)) + draw.like(word[1:])
    if word in STREET_WORDS or word.islower():
        return word
    ending = STREET_ENDINGS.search(word)
    name = "".join(SYLLABLES["latin"][draw.below(16)] for _ in range(3)).capitalize()
    return name + (ending.group() if ending else "")


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The stand-in for ``value``; further attempts give others."""
    draw = Draw(key, kind, value, attempt)
    script = "cyrillic" if re.search("[а-яё]", value.lower()) else "latin"
    if kind in NAME_KINDS:
        ending = ""
        if kind != "surname":
            names, ending = GIVEN_NAMES[kind[-1], script], GIVEN_ENDINGS[kind[-1], script]
            if attempt == 0:
                return names[draw.below(len(names))]
        return "".join(SYLLABLES[script][draw.below(16)] for _ in range(3 + attempt // 4)).capitalize() + ending
    if kind == "email":
        # Domains under example.com belong to nobody.
        return f"{draw.like(value.partition('@')[0])}@{draw.like('mail0')}.example.com"
    if kind == "address":
        return re.sub(r"[^\W\d_]+|\d+", lambda word: _street_part(draw, word.group()), value)
    if kind == "ip6":
        return "".join(f"{draw.below(16):{'X' if c.isupper() else 'x'}}" if c != ":" else c for c in value)
    if kind == "iban":
        rest = value[:2] + "00" + draw.like(value[4:])
        return f"{value[:2]}{98 - iban_rest(rest):02}{rest[4:]}"
    if kind == "national" and re.fullmatch(r"\d{8}-?[A-Z]", value):
        other = draw.like(value[:-1])
        return other + DNI_LETTERS[int(other[:8]) % 23]
    if kind == "ip":
        return ".".join(str(draw.below(256)) for _ in range(4))
    if kind == "phone" and value.startswith("+"):
        country = re.match(r"\+\d+", value).group() if re.match(r"\+\d{1,3}\D", value) else value[:2]
        return country + draw.like(value[len(country):])
    other = draw.like(value)
    if kind == "account" and luhn_sum(re.sub(r"\D", "", value)) == 0:
        last = next(str(d) for d in range(10) if luhn_sum(re.sub(r"\D", "", other[:-1]) + str(d)) == 0)
        other = other[:-1] + last
    return other


ENTITIES = "array<struct<start: int, end: int, kind: string, value: string>>"
_ENTITIES_ARROW = pa.list_(pa.struct([
    ("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("value", pa.string()),
]))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [
            [dict(zip(("start", "end", "kind", "value"), entity)) for entity in find_entities(text.as_py() or "")]
            for text in batch.column("text")
        ]
        yield batch.append_column("entities", pa.array(found, _ENTITIES_ARROW))


def _draw(key: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(name).to_pylist() for name in ("kind", "value", "attempt")))
            drawn = pa.array([surrogate(key, *row) for row in rows], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, drawn], [*batch.schema.names, "surrogate"])

    return run


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """(kind, value, surrogate) for distinct ``entities``, with no surrogate used twice in a kind."""
    settled = None
    drawn = entities.withColumn("attempt", F.lit(0))
    schema = "kind string, value string, attempt int, surrogate string"
    while True:
        drawn = saved(drawn.select("kind", "value", "attempt").mapInArrow(_draw(key), schema), "surrogates")
        everyone = drawn if settled is None else settled.unionByName(drawn)
        # The first holder by attempt keeps a surrogate; an original of that look outranks all.
        taken = everyone.select("kind", F.col("surrogate").alias("look"), F.struct("attempt", "value").alias("by"))
        originals = entities.select(
            "kind", F.col("value").alias("look"), F.struct(F.lit(-1).alias("attempt"), "value").alias("by")
        )
        owners = taken.unionByName(originals).groupBy("kind", "look").agg(F.min("by").alias("owner"))
        ranked = everyone.join(
            owners.withColumnRenamed("look", "surrogate"), ["kind", "surrogate"]
        )
        free = F.col("owner") == F.struct("attempt", "value")
        ranked = saved(ranked.withColumn("free", free).drop("owner"), "surrogate-owners")
        settled = ranked.where("free").drop("free")
        drawn = ranked.where("not free").withColumn("attempt", F.col("attempt") + 1)
        if drawn.isEmpty():
            return settled.select("kind", "value", "surrogate")


def _replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts = [], []
        for text, entities in zip(batch.column("text").to_pylist(), batch.column("stand_ins").to_pylist()):
            parts, at = [], 0
            for entity in sorted(entities, key=lambda entity: entity["start"]):
                name, original = entity["surrogate"], text[entity["start"]:entity["end"]]
                if entity["kind"] in NAME_KINDS and original.isupper():
                    name = name.upper()
                parts += [text[at:entity["start"]], name]
                at = entity["end"]
            texts.append("".join([*parts, text[at:]]))
            counts.append(len(entities))
        yield pa.RecordBatch.from_arrays(
            [batch.column("document"), pa.array(texts, pa.string()), pa.array(counts, pa.int64())],
            ["document", "text", "replaced"],
        )


def replace_personal_data(
    docs: DataFrame, key: bytes, text_col: str = "text", carry: list[str] | None = None
) -> DataFrame:
    """(document, text, replaced) for each row of ``docs``: its text with surrogates, and their number.

    ``document`` is a struct of the columns in ``carry`` (all but the text by
    default). Null texts stay null. Repeated rows are all returned, with equal texts. A task
    reads each text whole, however long. The same ``key`` gives the same surrogates,
    except for those that had to be drawn again among other data.
    """
    rest = carry or [name for name in docs.columns if name != text_col]
    columns = [F.col(f"`{name}`") for name in rest] or [F.lit(None).cast("int").alias("none")]
    rows = docs.select(
        F.struct(*columns).alias("document"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("row")
    )
    schema = rows.select("*", F.lit(None).cast(ENTITIES).alias("entities")).schema
    scanned = saved(rows.mapInArrow(_find, schema), "scanned-texts")
    # Most texts hold no personal data: they stay where they are, and only the others are joined.
    clean = scanned.where(F.size("entities") == 0).select("document", "text", F.lit(0).cast("long").alias("replaced"))
    touched = scanned.where(F.size("entities") > 0)
    mentions = touched.select("row", F.explode("entities").alias("entity")).select("row", "entity.*")
    chosen = assign_surrogates(mentions.select("kind", "value").distinct(), key)
    stand_ins = (
        mentions.join(chosen, ["kind", "value"])
        .groupBy("row").agg(F.collect_list(F.struct("start", "end", "kind", "surrogate")).alias("stand_ins"))
    )
    joined = touched.select("row", "document", "text").join(stand_ins, "row").select("document", "text", "stand_ins")
    return clean.unionByName(joined.mapInArrow(_replace, clean.schema))


def surrogate_job(spark: SparkSession, source_dir: str, key: bytes = b"pitlane") -> DataFrame:
    """Every document with surrogates for its personal data. Use a secret ``key`` for real data."""
    replaced = replace_personal_data(read_table(spark, source_dir, "documents"), key, carry=["doc_id"])
    return replaced.select("document.doc_id", "text", "replaced")
