"""Find benchmark passages in a training corpus with a positional inverted index.

The index holds a posting (term, document, position) for every corpus word
that a benchmark uses, and one end mark per document. It is written once and
serves both searches:

- exact phrases: the posting lists of a phrase's rarest terms are shifted by
  their offset in the phrase; documents and starts on which the lists agree are
  candidates, and only those are compared with the text;
- proximity: the terms of a phrase in any order within a few words of its
  rarest term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tejado.sources.tables import read_table

from .shared import ascii_lower, broadcast_if_small, documents, join_rows, saved, text_key

# Words of a benchmark window; a shorter item is one window.
WINDOW = 10
# Posting lists that are intersected for each phrase, the rarest first.
RAREST = 2
# Least number of different words in a window that is searched by proximity: fewer
# stand close together by chance.
DIFFERENT = 7
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# No word is empty, so the empty term can mark the end of each document.
END = ""


def words(text: Column) -> Column:
    """Runs of ASCII letters and digits and all non-ASCII characters, A-Z in lower case."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), _BETWEEN_WORDS), "")


def terms(text: Column) -> Column:
    """The words with all letters folded; equal words have equal terms.

    Folding every alphabet is much faster than folding A-Z alone. It can only
    add candidates, which the comparison with the text rejects.
    """
    folded = F.replace(F.lower(F.coalesce(text, F.lit(""))), F.lit("ς"), F.lit("σ"))
    return F.array_remove(F.split(folded, _BETWEEN_WORDS), "")


def phrase_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(item_id, phrase, n)`` for every run of ``window`` words of each item."""
    held = items.select("item_id", words(F.col("text")).alias("_words")).where(F.size("_words") > 0)
    n = F.least(F.size("_words"), F.lit(window))
    each = held.select(
        "item_id",
        n.alias("n"),
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.size("_words") - n),
                lambda at: F.concat_ws(" ", *[F.get("_words", at + k) for k in range(window)]),
            )
        ).alias("phrase"),
    )
    return each.distinct()


def build_index(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Write the postings ``(term, doc_id, text_key, at)`` of the words in ``vocabulary``.

    The postings of a document lie together, so the ids compress to almost
    nothing. Its end mark has the term ``END`` and stands at its word count.
    """
    end = vocabulary.sparkSession.range(1).select(F.lit(END).alias("term"))
    wanted = saved(vocabulary.select("term").union(end).distinct(), "vocabulary")
    marked = F.concat(terms(F.col("text")), F.array(F.lit(END)))
    every = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), F.posexplode(marked).alias("at", "term"))
    return saved(every.join(broadcast_if_small(wanted), "term").select("term", "doc_id", "text_key", "at"), "postings")


def rarest_terms(phrases: DataFrame, index: DataFrame, count: int) -> DataFrame:
    """``(phrase, n, term, offset, rank, lists)``: the ``count`` terms of each phrase with the fewest postings."""
    each = phrases.select("phrase", "n", F.posexplode(terms(F.col("phrase"))).alias("offset", "term"))
    sizes = index.where(F.col("term") != END).groupBy("term").agg(F.count("*").alias("postings"))
    first = each.groupBy("phrase", "n", "term").agg(F.min("offset").alias("offset"))
    ranked = first.join(sizes, "term", "left").withColumn("postings", F.coalesce("postings", F.lit(0)))
    order = Window.partitionBy("phrase").orderBy("postings", "offset")
    return (
        ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
        .withColumn("lists", F.count("*").over(Window.partitionBy("phrase"))).drop("postings")
    )


def exact_matches(docs: DataFrame, phrases: DataFrame, index: DataFrame) -> DataFrame:
    """``(doc_id, text_key, hits)`` with ``hits`` an array of ``(start, n, phrase)``.

    ``phrase`` is the hash of the phrase; starts are word positions. A document
    whose candidates all fail has an empty array.
    """
    lists = saved(
        rarest_terms(phrases.select("phrase", "n").distinct(), index, RAREST)
        .select("term", "offset", "n", "lists", F.xxhash64("phrase").alias("phrase")),
        "rarest-terms",
    )
    agreed = (
        index.join(broadcast_if_small(lists), "term")
        .groupBy("doc_id", "text_key", "phrase", "n", "lists", (F.col("at") - F.col("offset")).alias("start"))
        .agg(F.bit_or(F.expr("shiftleft(1, offset)")).alias("found"))
        .where((F.bit_count("found") == F.col("lists")) & (F.col("start") >= 0))
    )
    candidates = saved(
        agreed.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "n", "phrase")).alias("hits")), "candidates"
    )
    # few documents have candidates: leave the other texts out before anything is shuffled
    texts = join_rows(docs.select("doc_id", "text"), broadcast_if_small(candidates.select("doc_id", "text_key")), "left_semi")
    near = join_rows(texts.dropDuplicates(["doc_id", "text"]), candidates).select(
        "doc_id", text_key(F.col("text")).alias("text_key"), "hits", words(F.col("text")).alias("_words")
    )

    def same(hit: Column) -> Column:
        here = [F.when(F.lit(k) < hit["n"], F.get("_words", hit["start"] + k)) for k in range(WINDOW)]
        return F.xxhash64(F.concat_ws(" ", *here)) == hit["phrase"]

    return near.withColumn("hits", F.filter("hits", same)).drop("_words")


def proximity_matches(phrases: DataFrame, index: DataFrame, slack: int = 5, known: DataFrame | None = None) -> DataFrame:
    """``(doc_id, text_key, phrase, at)`` where all terms of a phrase stand close together.

    ``phrase`` is the hash of the phrase and ``at`` a posting of its rarest term
    with every other term at most ``n + slack`` words away, in any order. A phrase
    of one term has no order and no match. Phrases and documents in
    ``known(doc_id, text_key, phrase)`` are left out.

    Postings meet by document and block of positions, so a long document is not
    one group. The two rarest terms meet first, which leaves few places for the
    others.
    """
    every = saved(
        rarest_terms(phrases.select("phrase", "n").distinct(), index, WINDOW).where("lists > 1")
        .select(F.xxhash64("phrase").alias("phrase"), "term", "rank", "lists", (F.col("n") + slack).alias("reach")),
        "phrase-terms",
    )
    block = F.floor(F.col("at") / (WINDOW + slack))
    around = F.explode(F.array(*[F.floor(F.col("anchor") / (WINDOW + slack)) + k for k in (-1, 0, 1)])).alias("block")

    def postings(rank: int) -> DataFrame:
        return index.join(broadcast_if_small(every.where(F.col("rank") == rank)), "term")

    def close(keys: list[str]) -> list[Column]:
        return [*[F.col(f"w.{c}").eqNullSafe(F.col(f"p.{c}")) for c in keys], F.abs(F.col("p.at") - F.col("w.anchor")) <= F.col("w.reach")]

    place = ["doc_id", "text_key", "phrase"]
    first = postings(1).withColumnRenamed("at", "anchor").select(*place, "reach", "anchor", around)
    second = postings(2).select(*place, "at", block.alias("block"))
    anchors = first.alias("w").join(second.alias("p"), close([*place, "block"]), "left_semi").select(*place, "anchor").distinct()
    if known is not None:
        same = [F.col(f"a.{c}").eqNullSafe(F.col(f"k.{c}")) for c in place]
        anchors = anchors.alias("a").join(known.select(*place).alias("k"), same, "left_anti")
    anchors = saved(anchors, "anchors")
    wanted = saved(anchors.join(broadcast_if_small(every), "phrase").select(*place, "anchor", "term", "rank", "lists", "reach", around), "wanted-terms")
    # few documents have anchors: leave the postings of the others out before anything is shuffled
    holders = broadcast_if_small(saved(anchors.select("doc_id", "text_key").distinct(), "anchored"))
    met = join_rows(index, holders, "left_semi").withColumn("block", block).alias("p").join(
        broadcast_if_small(wanted).alias("w"), close(["doc_id", "text_key", "term", "block"])
    )
    return (
        met.groupBy("w.doc_id", "w.text_key", "w.phrase", "w.anchor", "w.lists")
        .agg(F.bit_or(F.expr("shiftleft(1, w.rank)")).alias("found"))
        .where(F.bit_count("found") == F.col("lists")).select("doc_id", "text_key", "phrase", F.col("anchor").alias("at"))
    )


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc_id, text_key, n_words, n_hit, items, n_near, near_items)`` for every row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of a benchmark window and
    ``items`` holds the ids of the items with such a window. ``n_near`` counts the
    full windows whose words stand close together in another order or with others
    between them, and ``near_items`` holds the ids of their items. Null and empty
    texts have no words. Rows that repeat an id are told apart by their text;
    items without an id count as hits but are not listed.
    """
    windows = saved(phrase_windows(items), "windows")
    index = build_index(docs, windows.select(F.explode(terms(F.col("phrase"))).alias("term")))
    hits = saved(exact_matches(docs, windows, index), "hits")
    covered = F.aggregate(
        F.array_sort("hits"),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda acc, hit: F.struct(
            F.greatest(acc["end"], hit["start"] + hit["n"]).alias("end"),
            (acc["n"] + F.greatest(hit["start"] + hit["n"] - F.greatest(acc["end"], hit["start"]), F.lit(0))).alias("n"),
        ),
        lambda acc: acc["n"],
    )
    sources = windows.select(F.xxhash64("phrase").alias("phrase"), F.col("item_id").cast("string").alias("item_id"))
    named = (
        hits.select("doc_id", "text_key", F.explode(F.array_distinct(F.transform("hits", lambda h: h["phrase"]))).alias("phrase"))
        .join(broadcast_if_small(sources), "phrase").groupBy("doc_id", "text_key").agg(F.collect_set("item_id").alias("items"))
    )
    counted = hits.select("doc_id", "text_key", covered.alias("n_hit"))
    full = windows.where((F.col("n") == WINDOW) & (F.size(F.array_distinct(terms(F.col("phrase")))) >= DIFFERENT))
    exact = hits.select("doc_id", "text_key", F.explode(F.transform("hits", lambda h: h["phrase"])).alias("phrase")).distinct()
    near = saved(
        proximity_matches(full, index, known=exact).join(broadcast_if_small(sources), "phrase").groupBy("doc_id", "text_key")
        .agg(F.count_distinct("phrase").alias("n_near"), F.collect_set("item_id").alias("near_items")),
        "near-matches",
    )
    every = index.where(F.col("term") == END).select("doc_id", "text_key", F.col("at").alias("n_words"))
    found = join_rows(join_rows(every, counted, "left"), named, "left")
    return join_rows(found, broadcast_if_small(near.select("doc_id", "text_key", "n_near", "near_items")), "left").select(
        "doc_id", "text_key", F.col("n_words").cast("long"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.coalesce("near_items", F.array().cast("array<string>")).alias("near_items"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words repeat benchmark passages, of which items, and
    the items whose words it has close together in another order."""
    found = contamination(documents(spark, data_dir).select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.array_join(F.array_sort("near_items"), ",").alias("near_items"),
    )
