"""Benchmark decontamination with a positional inverted index.

The index lists where in the training texts a term stands.  An item of the
benchmark occurs in a text where the lists of its terms, each moved back by the
term's place in the item, meet.  Only the rarest terms of each window are looked
up: their lists are short, and few places are left for the exact comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm.common import broadcast_if_small, document_key, free_name, store
from barforge.sources.tables import read_table

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def terms_of(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, A to Z in lower case; NULL has none."""
    return F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALL), BETWEEN), lambda w: w != "")


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once for each row."""
    return F.transform(F.array(value), use)[0]


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(document, term, at): where each of ``terms`` stands in the texts of ``docs``."""
    words = docs.select("document", F.posexplode(terms_of(F.col("text"))).alias("at", "term"))
    return words.join(broadcast_if_small(terms), "term")


def _anchors(items: DataFrame, docs: DataFrame, window: int, rarest: int) -> DataFrame:
    """For each item the places of the rarest terms of each of its windows: (item, windows).

    A window with a term that no text has can't occur and is left out.
    """
    terms = items.select("item", F.posexplode("terms").alias("place", "term"))
    counts = postings(docs, terms.select("term").distinct()).groupBy("term").count()
    starts = F.sequence(F.greatest(F.col("place") - window + 1, F.lit(0)), F.least(F.col("place"), F.greatest(F.col("size") - window, F.lit(0))))
    known = terms.join(items.select("item", F.size("terms").alias("size")), "item").join(counts, "term")
    windows = known.select("item", "size", "place", "count", F.explode(starts).alias("start")).groupBy("item", "size", "start")
    ranked = windows.agg(F.array_sort(F.collect_list(F.struct("count", "place"))).alias("found"))
    whole = ranked.filter(F.size("found") == F.least(F.col("size"), F.lit(window)))
    chosen = F.array_sort(F.slice(F.col("found.place"), 1, rarest))
    return whole.groupBy("item").agg(F.collect_set(chosen).alias("windows"))


def find_phrases(docs: DataFrame, items: DataFrame, window: int = 13, rarest: int = 2, slack: int = 4) -> DataFrame:
    """Where ``items`` (item, terms) occur in ``docs`` (document, text).

    One row (document, item, hit, near) for each item that a document may hold.
    ``hit``: the places of document words inside an occurrence of ``window``
    consecutive item terms, or of the whole item if it is shorter; empty if there
    is none.  ``near``: two of the item's rarest terms stand as in the item, give or take ``slack`` words.
    """
    anchors = store(_anchors(items, docs, window, rarest), "anchors")
    places = anchors.select("item", F.explode(F.array_distinct(F.flatten("windows"))).alias("place"))
    looked_up = places.join(items, "item").select("item", "place", F.get("terms", F.col("place")).alias("term"))
    index = store(postings(docs, looked_up.select("term").distinct()), "postings")
    moved = index.join(broadcast_if_small(looked_up), "term").select(
        "document", "item", F.struct((F.col("at") - F.col("place")).alias("start"), "place").alias("meets")
    )
    lists = moved.groupBy("document", "item").agg(F.sort_array(F.collect_set("meets")).alias("meets"))
    following = F.slice("meets", 2, F.size("meets"))
    close = F.zip_with("meets", following, lambda a, b: (a["place"] != b["place"]) & (b["start"] - a["start"] <= slack))
    near = F.exists(close, lambda x: F.coalesce(x, F.lit(False)))
    # Rows are in order of their start: those with the same start are one alignment of the item.  From its first row on, an
    # alignment has at most as many rows as the item has places, so each start is tested against these and not the whole list.
    most = F.size(F.array_distinct(F.flatten("windows")))
    single = F.exists("windows", lambda w: F.size(w) == 1)
    met = lists.join(broadcast_if_small(anchors.select("item", "windows", most.alias("most"), single.alias("single"))), "item")

    def whole(meet: Column, i: Column) -> Column:
        holds = lambda rows: F.exists(
            "windows", lambda w: F.forall(w, lambda place: F.array_contains(rows, F.struct(meet["start"].alias("start"), place.alias("place"))))
        )
        several = F.coalesce(F.get("meets", i + 1)["start"] == meet["start"], F.lit(False))
        return (F.col("single") | several) & _let(F.slice("meets", i + 1, F.col("most")), holds)

    starts = F.array_distinct(F.transform(F.filter("meets", whole), lambda meet: meet["start"]))
    met = met.select("document", "item", starts.alias("starts"), near.alias("near"))
    met = store(met.filter(F.col("near") | (F.size("starts") > 0)), "alignments")
    return _compare(docs, items, met, window)


def _compare(docs: DataFrame, items: DataFrame, met: DataFrame, window: int) -> DataFrame:
    """Compare the documents' words with the items' at each alignment, term by term."""
    to_check = met.filter(F.size("starts") > 0).join(broadcast_if_small(items), "item")
    wanted = to_check.groupBy("document").agg(F.collect_list(F.struct("item", "starts", F.size("terms").alias("size"))).alias("wanted"))
    found = docs.select("document", "text").join(broadcast_if_small(store(wanted, "wanted")), "document")
    cut = lambda words: F.flatten(
        F.transform(
            F.col("wanted"),
            lambda w: F.transform(
                w["starts"],
                lambda s: F.struct(
                    w["item"].alias("item"),
                    s.alias("start"),
                    F.transform(F.sequence(F.lit(0), w["size"] - 1), lambda i: F.get(words, s + i)).alias("words"),
                ),
            ),
        )
    )
    pieces = found.select("document", F.inline(_let(terms_of(F.col("text")), cut)))
    same = F.zip_with("words", "terms", lambda a, b: F.coalesce(a == b, F.lit(False)))
    length = F.least(F.size("terms"), F.lit(window))
    matching = lambda equal: F.filter(
        F.sequence(F.lit(0), F.size(equal) - length), lambda i: F.forall(F.slice(equal, i + 1, length), lambda x: x)
    )
    windows = pieces.join(broadcast_if_small(items), "item").select("document", "item", "start", length.alias("length"), _let(same, matching).alias("at"))
    hit = F.flatten(F.transform("at", lambda i: F.sequence(F.col("start") + i, F.col("start") + i + F.col("length") - 1)))
    hits = windows.filter(F.size("at") > 0).select("document", "item", F.array_distinct(hit).alias("hit"))
    hits = hits.groupBy("document", "item").agg(F.array_distinct(F.flatten(F.collect_list("hit"))).alias("hit"))
    return met.select("document", "item", "near").join(hits, ["document", "item"], "left").withColumn("hit", F.coalesce("hit", F.array().cast("array<int>")))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, max_share: float = 0.05) -> DataFrame:
    """How much of each row of ``docs`` (doc_id, text) is benchmark text (item_id, text).

    ``n_words``, ``n_hit`` (words inside an occurrence), ``items`` (ids of the items
    that occur, sorted as text), ``near_items`` (ids of items with only a proximity
    match), and ``contaminated``: some hit, and at least ``max_share`` of the words.
    Rows that repeat an id and a text get the same values.  NULL texts have no
    words; items without words never occur; an item without an id counts as ``""``.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), document_key().alias("document"))
    named = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), terms_of(F.col("text")).alias("terms"))
    items = store(named.filter(F.size("terms") > 0).distinct().withColumn("item", F.xxhash64("item_id", "terms")), "items")
    found = find_phrases(keyed.select("document", "text"), items.select("item", "terms"), window)
    found = found.join(broadcast_if_small(items.select("item", "item_id")), "item")
    hit = F.size("hit") > 0
    by_document = found.groupBy("document").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("hit")))).cast("long").alias("n_hit"),
        F.array_sort(F.collect_set(F.when(hit, F.col("item_id")))).alias("items"),
        F.array_sort(F.collect_set(F.when(~hit & F.col("near"), F.col("item_id")))).alias("near_items"),
    )
    sized = keyed.select("doc_id", "document", F.size(terms_of(F.col("text"))).cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    joined = sized.join(broadcast_if_small(store(by_document, "contaminated")), "document", "left")
    joined = joined.select("doc_id", "document", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"))
    return joined.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= max_share * F.col("n_words")))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark text in every document, with a digest of the items' ids."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "near_items",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no more benchmark text than allowed, with their columns as they were."""
    name = free_name(docs, "document")
    bad = contamination(docs, benchmark).filter("contaminated").select(F.col("document").alias(name)).distinct()
    return docs.withColumn(name, document_key()).join(broadcast_if_small(store(bad, "contaminated-ids")), name, "left_anti").select(*docs.columns)
