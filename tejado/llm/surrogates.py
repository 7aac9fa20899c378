"""Replace personal data by invented data of the same kind and form.

Every distinct entity of the corpus gets one surrogate, so mentions of the same
person, address or number still belong together, and different ones stay
different. Spellings of one entity, such as SMITH and Smith or a number with and
without spaces, share a surrogate, which takes the form of each mention.
Surrogates follow from a secret key; a collision, between two surrogates or with
an entity that really occurs, is resolved by another try.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import broadcast_if_small, documents, join_rows, saved, text_key

# Surrogates can be recomputed by whoever knows the key: set one of your own.
KEY = "tejado"
# Draws of one length; then surrogates get one letter, digit or syllable longer.
TRIES = 8

NUMBERS = re.compile(
    r"(?=[+(\d])(?<![\w+.-])(?:"
    r"(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d))"
    r"|(?P<card>\d{4}([ -]?)\d{4}\3\d{4}\3\d{1,7}(?!\d))"
    r"|(?P<identity>\d{3}-\d{2}-\d{4}(?![\d-]))"
    r"|(?P<phone>(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?|\(\d{3}\) ?|\d{3}[.-](?=\d{3}[.-]\d{4}))\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d))"
    r")"
)
# A name is recognised by the title before it, which also tells the gender, and
# then wherever else it stands in the same text.
TITLES = {
    "m": "Mr Herr Monsieur Señor Sr Г-н Господин Κύριος".split(),
    "f": "Mrs Ms Miss Frau Madame Mme Señora Sra Г-жа Госпожа Κυρία".split(),
}
NAMES = re.compile(
    rf"\b(?P<title>{'|'.join(t for titles in TITLES.values() for t in titles)})\b\.? "
    r"(?:(?P<first>[^\W\d_a-z][^\W\d_]+) )?(?P<last>[^\W\d_a-z][^\W\d_]+)"
)
CAPITALISED = re.compile(r"\b[^\W\d_a-z][^\W\d_]+\b")
FIRST_NAMES = {
    ("LATIN", "m"): "Adam Bruno Carl David Emil Felix Hugo Ivan Jonas Karl Leo Martin Nico Oscar Paul Robin Simon Thomas Victor".split(),
    ("LATIN", "f"): "Alma Bianca Clara Diana Emma Flora Greta Helena Irene Julia Karla Laura Maria Nina Olivia Paula Rosa Sofia Teresa".split(),
    ("CYRILLIC", "m"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Максим Павел".split(),
    ("CYRILLIC", "f"): "Алина Вера Галина Дарья Елена Ирина Ксения Мария Ольга Софья".split(),
    ("GREEK", "m"): "Αλέξης Γιάννης Δημήτρης Κώστας Νίκος Πέτρος".split(),
    ("GREEK", "f"): "Άννα Δήμητρα Ελένη Κατερίνα Μαρία Σοφία".split(),
}
SYLLABLES = {
    "LATIN": "bal dor fen gar hol kin lam mar nor pel ros sen tal ver win".split(),
    "CYRILLIC": "бар вол гор дан зел кам лев мир нов пол рос сан тар".split(),
    "GREEK": "βαλ γαρ δελ καρ λαμ μαρ νικ παπ ρον στα".split(),
}
LETTERS = {"LATIN": "abcdefghijklmnopqrstuvwxyz", "CYRILLIC": "абвгдежзиклмнопрстуфхцчшщэюя", "GREEK": "αβγδεζηθικλμνξοπρστυφχψω"}


def find_entities(text: str) -> list[tuple[int, int, str, str]]:
    """``(start, end, kind, value)`` of all entities, in order, without overlaps."""
    found, at = [], text.find("@")
    while at >= 0:
        head = re.search(r"[\w.+-]+\Z", text[max(0, at - 64) : at])
        tail = re.compile(r"[\w-]+(?:\.[\w-]+)+").match(text, at + 1)
        if head and tail:
            found.append((at - len(head[0]), tail.end(), "email", text[at - len(head[0]) : tail.end()]))
        at = text.find("@", at + 1)
    found += [(*m.span(m.lastgroup or 0), m.lastgroup, m[m.lastgroup]) for m in NUMBERS.finditer(text)]
    firsts, lasts, titled = {}, {}, []
    for m in NAMES.finditer(text):
        gender = next(g for g, titles in TITLES.items() if m["title"] in titles)
        if m["first"]:
            titled.append((*m.span("first"), f"first name {gender}", m["first"]))
            firsts.setdefault(common_form("name", m["first"]), f"first name {gender}")
        titled.append((*m.span("last"), "last name", m["last"]))
        lasts[common_form("name", m["last"])] = "last name"
    if titled:
        known, starts = firsts | lasts, {start for start, *_ in titled}
        for m in CAPITALISED.finditer(text):
            kind = known.get(common_form("name", m[0]))
            if kind and m.start() not in starts and not m[0][0].islower():
                titled.append((*m.span(), kind, m[0]))
    kept, end = [], 0
    # where an address starts with a name, the address counts
    for entity in sorted(found + titled, key=lambda x: (x[0], -x[1])):
        if entity[0] >= end:
            kept.append(entity)
            end = entity[1]
    return kept


def common_form(kind: str, value: str) -> str:
    """The same text for all spellings of an entity."""
    if "name" in kind:
        return value.upper().title()
    if kind == "email":
        return value.lower()
    return value if kind == "ip" else "".join(str(int(char)) for char in value if char.isdecimal())


def in_form_of(mention: str, new: str) -> str:
    """A surrogate with the capitals, or the spaces and signs, of the mention that it replaces."""
    if new.isdecimal():
        digits = iter(new)
        return "".join(next(digits) if char.isdecimal() else char for char in mention) + "".join(digits)
    if "@" in new and len(new) == len(mention):
        return "".join(b.upper() if a.isupper() else b for a, b in zip(mention, new))
    return new.upper() if mention.isupper() else new


def script_of(value: str) -> str:
    for char in value:
        name = unicodedata.name(char, "")
        if char.isalpha():
            return next((script for script in LETTERS if name.startswith(script)), "LATIN")
    return "LATIN"


def surrogate(kind: str, value: str, attempt: int, key: str) -> str:
    """An invented value of the same kind, script and form, and of the same length for the first tries."""
    seed = hashlib.blake2b(f"{kind}|{value}|{attempt}".encode(), key=key.encode()[:64]).digest()
    draw = int.from_bytes(seed)

    def pick(choices):
        nonlocal draw
        draw, k = divmod(draw, len(choices))
        return choices[k]

    script = script_of(value)
    if kind.endswith("name") or kind.startswith("first"):
        names = FIRST_NAMES.get((script, kind[-1])) if kind.startswith("first") and attempt < TRIES else None
        new = pick(names) if names else "".join(pick(SYLLABLES[script]) for _ in range(2 + attempt // TRIES)).title()
        return new.upper() if value.isupper() else new
    if kind == "ip":
        return ".".join(str(pick(range(1, 255))) for _ in range(4))
    valid = kind == "card" and _luhn(value) == 0
    # a short form has few surrogates, so later tries are longer
    value = ("a" if kind == "email" else "0") * (attempt // TRIES) + value
    stays = value.rfind(".") if kind == "email" else len(value)
    new = []
    for at, char in enumerate(value):
        if draw < 1 << 16:
            draw = int.from_bytes(hashlib.blake2b(seed + at.to_bytes(4), key=key.encode()[:64]).digest())
        if at >= stays or not char.isalnum():
            new.append(char)
        elif char.isdigit():
            new.append(str(pick(range(10))))
        else:
            letter = pick(LETTERS[script_of(char)])
            new.append(letter.upper() if char.isupper() else letter)
    if valid:
        last = max(k for k, char in enumerate(new) if char.isdigit())
        new[last] = "0"
        new[last] = str(-_luhn("".join(new)) % 10)
    return "".join(new)


def _luhn(number: str) -> int:
    digits = [int(char) for char in number if char.isdigit()][::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10


def entities(docs: DataFrame) -> DataFrame:
    """One row ``(doc_id, text_key, start, end, kind, value)`` for each entity, ``value`` in its common form."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, *entity) for row, text in enumerate(batch.column(2).to_pylist()) for entity in find_entities(text or "")]
            rows, starts, ends, kinds, values = zip(*found) if found else ((),) * 5
            values = list(map(common_form, kinds, values))
            ids = batch.select([0, 1]).take(pa.array(rows, pa.int64()))
            new = [pa.array(starts, pa.int32()), pa.array(ends, pa.int32()), pa.array(kinds, pa.string()), pa.array(values, pa.string())]
            yield pa.RecordBatch.from_arrays([*ids.columns, *new], ["doc_id", "text_key", "start", "end", "kind", "value"])

    rows = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text")
    schema = f"doc_id {rows.dtypes[0][1]}, text_key long, start int, end int, kind string, value string"
    return rows.mapInArrow(run, schema)


def assign_surrogates(found: DataFrame, key: str = KEY) -> DataFrame:
    """``(kind, value, surrogate)`` for all distinct entities, each surrogate once.

    Of entities that draw the same surrogate the first in order keeps it, the
    others draw again, as do those that draw a value of the corpus.
    """

    @F.pandas_udf("string")
    def draw(kind: pd.Series, value: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([surrogate(*entity, key) for entity in zip(kind, value, attempt)], dtype=object)

    real = found.select("kind", "value").distinct()
    drawn = saved(real.withColumn("attempt", F.lit(0)).withColumn("surrogate", draw("kind", "value", "attempt")), "surrogates")
    values = saved(real.select(F.col("value").alias("surrogate")).distinct(), "values")
    while True:
        owners = drawn.groupBy("surrogate").agg(F.min(F.struct("kind", "value")).alias("owner"))
        marked = drawn.join(owners, "surrogate").join(values.withColumn("real", F.lit(True)), "surrogate", "left")
        lost = F.col("real").isNotNull() | (F.struct("kind", "value") != F.col("owner"))
        marked = saved(marked.select("kind", "value", "attempt", "surrogate", lost.alias("lost")), "collisions")
        again = marked.where("lost")
        if again.isEmpty():
            return marked.select("kind", "value", "surrogate")
        again = again.withColumn("attempt", F.col("attempt") + 1).withColumn("surrogate", draw("kind", "value", "attempt"))
        drawn = saved(marked.where("NOT lost").unionByName(again).drop("lost"), "surrogates")


def replace_entities(docs: DataFrame, key: str = KEY) -> DataFrame:
    """Replace all entities in ``text`` and add ``n_replaced``.

    Texts without entities, null and empty ones stay as they are. Rows that repeat
    an id are told apart by their text. An input column ``n_replaced`` is replaced.
    """
    found = saved(entities(docs), "entities")
    # rows that repeat both id and text report their entities several times
    named = found.distinct().join(assign_surrogates(found, key), ["kind", "value"])
    spans = saved(
        named.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_list(F.struct("start", "end", "surrogate"))).alias("_spans")), "spans"
    )

    @F.pandas_udf("string")
    def rewrite(texts: pd.Series, spans: pd.Series) -> pd.Series:
        new = []
        for text, changes in zip(texts, spans):
            parts, at = [], 0
            for change in changes:
                mention = text[change["start"] : change["end"]]
                parts += [text[at : change["start"]], in_form_of(mention, change["surrogate"])]
                at = change["end"]
            new.append("".join(parts) + text[at:])
        return pd.Series(new, dtype=object)

    docs = docs.drop("n_replaced")
    some = broadcast_if_small(spans)
    changed = join_rows(docs, some).select(
        *[rewrite("text", "_spans").alias(c) if c == "text" else c for c in docs.columns],
        F.size("_spans").cast("long").alias("n_replaced"),
    )
    same = join_rows(docs, some, "left_anti").withColumn("n_replaced", F.lit(0).cast("long"))
    return same.unionByName(changed)


def surrogate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the number of replaced entities and the text with surrogates."""
    return replace_entities(documents(spark, data_dir).select("doc_id", "text")).select("doc_id", "n_replaced", "text")
