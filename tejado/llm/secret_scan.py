"""Find credentials in texts: known formats by pattern, unknown ones by entropy."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tejado.functions.geometry import let

from .shared import documents

# Known formats in the order in which spans with the same start are listed:
# kind, pattern, the group whose length counts, its least length.
FORMATS = (
    (
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
# Character classes whose long runs are candidates for the entropy test: kind,
# run, least entropy in bits of a window of WINDOW characters. The fewer characters
# a class has, the fewer bits a random run reaches.
CLASSES = (
    ("entropy_hex", r"(?<![A-Za-z0-9+/_=-])[0-9A-Fa-f]{20,}(?![A-Za-z0-9+/_=-])", 3.2),
    ("entropy_base64", r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}", 3.9),
    ("entropy_lower", r"(?<![A-Za-z0-9])(?=[0-9a-f]*[g-z])[0-9a-z]{20,}(?![A-Za-z0-9])", 3.2),
)
WINDOW = 20
# Candidates that are no secrets: words and paths of letters, plain numbers, UUIDs.
ALLOWED = (
    r"^[A-Za-z/_=-]+$|^[0-9/_=+-]+$"
    r"|^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$"
)
# Alphabets in order and documentation samples, which make a span harmless unless
# they only belong to the name before "=" and a value.
SAMPLES = r"(?i:0123456789|abcdefghij|example|placeholder|x{8})(?![^=]*=[^=])"
FIRST, LAST = ord("+"), ord("z")


def _span(start: Column, end: Column, kind: str) -> Column:
    rank = [k for k, *_ in (*FORMATS, *CLASSES)].index(kind)
    return F.struct(start.cast("int").alias("start"), F.lit(rank).alias("rank"), end.cast("int").alias("end"), F.lit(kind).alias("kind"))


def _none() -> Column:
    return F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")


def _running_sums(values: Column) -> Column:
    """For every number of an array, the sum up to and including it.

    Each pass adds the sums that end 1, 2, 4, ... places earlier, so the time
    grows with ``n * log(n)``; appending to an array would copy it every time.
    """
    distances = F.filter(F.array(*[F.lit(1 << k) for k in range(31)]), lambda d: d < F.size(values))
    return F.aggregate(
        distances, values, lambda sums, d: F.transform(sums, lambda x, i: x + F.coalesce(F.get(sums, i - d), F.lit(0)))
    )


def _matches(text: Column, pattern: str, group: int) -> Column:
    """Every match with its start in code points: ``(start, match, part)``.

    Spark returns matches without positions; the pieces between them give the
    positions by a running sum of lengths. ``part`` is the text of ``group``.
    """

    def placed(found: Column) -> Column:
        lengths = F.zip_with(
            F.split(text, pattern, -1), found, lambda piece, match: F.length(piece) + F.coalesce(F.length(match), F.lit(0))
        )
        part = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
        both = F.zip_with(found, part, lambda match, part: F.struct(match.alias("match"), part.alias("part")))
        return let(
            let(lengths, _running_sums),
            lambda ends: F.transform(
                both,
                lambda x, i: F.struct(
                    (F.get(ends, i) - F.length(x["match"])).alias("start"), x["match"].alias("match"), x["part"].alias("part")
                ),
            ),
        )

    return F.when(text.rlike(pattern), let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed))


def _hot_part(candidate: Column, least: float) -> Column:
    """First and last character of the windows that reach ``least`` bits.

    Each step changes the count of the character that enters the window and of
    the one that leaves it, and with them the sum of ``c * log2(c)``; the
    entropy of the window follows from that sum. The counts stand in a text,
    one letter for each character of the class, from ``A`` for none.
    """
    weights = [c * math.log2(c) if c else 0.0 for c in range(WINDOW + 2)]
    rise = F.array(*[F.lit(after - before) for before, after in zip(weights, weights[1:])])

    def count(acc: Column, char: Column) -> Column:
        return F.ascii(F.substring(acc["counts"], F.ascii(char) - FIRST + 1, F.lit(1))) - ord("A")

    def changed(counts: Column, char: Column, number: Column) -> Column:
        return F.overlay(counts, F.char(number + ord("A")), F.ascii(char) - FIRST + 1, F.lit(1))

    def seen(acc: Column) -> tuple[Column, Column]:
        hot = (acc["at"] >= WINDOW) & (math.log2(WINDOW) - acc["sum"] / WINDOW >= least)
        first = F.when(hot & (acc["first"] < 0), acc["at"] - WINDOW).otherwise(acc["first"])
        return first.alias("first"), F.when(hot, acc["at"]).otherwise(acc["last"]).alias("last")

    def step(acc: Column, char: Column) -> Column:
        full = acc["at"] >= WINDOW
        out = F.substring(acc["tail"], 1, 1)
        same = full & (out == char)
        entered = changed(acc["counts"], char, count(acc, char) + 1)
        return F.struct(
            (acc["at"] + 1).alias("at"),
            F.concat(F.when(full, F.substring(acc["tail"], 2, WINDOW)).otherwise(acc["tail"]), char).alias("tail"),
            F.when(same, acc["counts"]).when(full, changed(entered, out, count(acc, out) - 1)).otherwise(entered).alias("counts"),
            F.when(same, acc["sum"])
            .otherwise(acc["sum"] + (F.get(rise, count(acc, char)) - F.when(full, F.get(rise, count(acc, out) - 1)).otherwise(0.0)))
            .alias("sum"),
            *seen(acc),
        )

    state = F.struct(
        F.lit(0).alias("at"), F.lit("").alias("tail"), F.lit("A" * (LAST - FIRST + 1)).alias("counts"),
        F.lit(0.0).alias("sum"), F.lit(-1).alias("first"), F.lit(-1).alias("last"),
    )
    return F.aggregate(F.split(candidate, ""), state, step, lambda acc: F.struct(*seen(acc)))


def _known(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    kept = F.filter(_matches(text, pattern, group), lambda x: F.length(x["part"]) >= least)
    return F.transform(kept, lambda x: _span(x["start"], x["start"] + F.length(x["match"]), kind))


def _unknown(text: Column, kind: str, pattern: str, least: float) -> Column:
    candidates = F.filter(_matches(text, pattern, 0), lambda x: ~x["match"].rlike(ALLOWED))
    scored = F.transform(
        candidates, lambda x: F.struct(x["start"].alias("start"), x["match"].alias("match"), _hot_part(x["match"], least).alias("hot"))
    )

    def no_sample(x: Column) -> Column:
        hot = x["hot"]
        return ~F.substring(x["match"], hot["first"] + 1, hot["last"] - hot["first"]).rlike(SAMPLES)

    return F.transform(
        F.filter(scored, lambda x: (x["hot"]["first"] >= 0) & no_sample(x)),
        lambda x: _span(x["start"] + x["hot"]["first"], x["start"] + x["hot"]["last"], kind),
    )


def _number(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets``, an array of ``(start, rank, end, kind)``, to every row.

    Positions are code points, ends exclusive; spans stand by start, then in the
    order of ``FORMATS`` and ``CLASSES``. Known formats are always reported; a
    run of a character class is reported from its first to its last window of
    high entropy unless the run is on the allow-list or the span holds a sample. A
    null text has no secrets. An input column named ``secrets`` is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    parts = [_known(text, *known) for known in FORMATS] + [_unknown(text, *unknown) for unknown in CLASSES]
    return docs.withColumn("secrets", F.array_sort(F.concat(*[F.coalesce(p, _none()) for p in parts])))


def _joined(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ","
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the secrets of each known format and all spans found."""
    base = F.filter("secrets", lambda x: x["rank"] < len(FORMATS))
    found = find_secrets(documents(spark, data_dir).select("doc_id", "text"))
    return found.select(
        "doc_id",
        *[_number(kind) for kind, *_ in FORMATS],
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.col("secrets")).alias("spans"),
    )
