"""Secrets in texts: known forms by pattern, others by how random they look.

Passwords after a key word, cloud access keys and long hexadecimal strings are
found by their form.  Any other long token is put to a battery of tests, each
for the alphabet the token seems to be written in: how evenly it uses the
letters, how often the kind of character changes (runs), and whether neighbours
depend on each other.  All three weigh how likely the token is as a random string
of its alphabet against how likely it is as words and numbers put together, and
together they bound the chance that an ordinary token looks as random.  Which
letters and neighbours are usual in words is counted in the corpus itself, so that
it holds for the languages of its texts.  Over all
tokens of a corpus, the share of false finds is kept below a limit by the
Benjamini-Hochberg rule.
"""

from __future__ import annotations

from collections import defaultdict
from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge.llm.common import broadcast_if_small, document_key, free_name, store
from barforge.sources.tables import read_table

ASSIGN = "(?i:(password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
# Kinds in the order in which equal starts are listed.  A maximal run with a least length is the same as a run that is long enough.
KINDS = [("assign", ASSIGN), ("access", "AKIA[A-Z0-9]{12,}"), ("hex", "[0-9a-f]{32,}")]
TOKEN = "[A-Za-z0-9+/=_-]{20,}"
# Alphabets that a token may be written in: name, pattern of the token without padding, letters, and the chance
# that an ordinary token of this alphabet changes its kind of character from one place to the next.
LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
ENCODINGS = [
    ("hex", "[0-9a-f]+|[0-9A-F]+", DIGITS + "abcdef", 0.1),
    ("base32", "[A-Z2-7]+", UPPER + "234567", 0.1),
    ("base36", "[a-z0-9]+|[A-Z0-9]+", DIGITS + LOWER, 0.1),
    ("base64", ".*", UPPER + LOWER + DIGITS + "+/", 0.3),
]
SPAN = "struct<start:int,end:int,rank:int,kind:string>"
BLOCK = 256  # places worked through at a time in a long list
STEPS = 4  # costs are kept in quarters of a natural logarithm, as characters from "a" on


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once for each row."""
    return F.transform(F.array(value), use)[0]


def _running_sums(numbers: Column) -> Column:
    """The sum of ``numbers`` up to each place.

    They are added up in blocks, as a list that grows number by number is copied each time.
    """

    def add_up(block: Column) -> Column:
        step = lambda done, n: F.struct((done["sum"] + n).alias("sum"), F.concat(done["sums"], F.array(done["sum"] + n)).alias("sums"))
        return F.aggregate(block, F.struct(F.lit(0).alias("sum"), F.array().cast("array<int>").alias("sums")), step)["sums"]

    cut = lambda all_of_them: F.transform(_block_starts(all_of_them), lambda i: add_up(F.slice(all_of_them, i + 1, BLOCK)))
    totals = lambda blocks: add_up(F.transform(blocks, lambda block: F.element_at(block, -1)))
    put_together = lambda blocks: _let(
        totals(blocks),
        lambda before: F.flatten(F.transform(blocks, lambda block, i: F.transform(block, lambda x: x + F.coalesce(F.get(before, i - 1), F.lit(0))))),
    )
    return _let(_let(numbers, cut), put_together)


def _block_starts(values: Column) -> Column:
    return F.sequence(F.lit(0), F.size(values) - 1, F.lit(BLOCK))


def _places(text: Column, pattern: str) -> Column:
    """Start, end (exclusive) and text of the leftmost matches that don't overlap."""

    def placed(matches: Column) -> Column:
        # The text between matches and the matches themselves alternate, so their lengths add up to places.
        lengths = F.zip_with(matches, F.slice(F.split(text, pattern, -1), 1, F.size(matches)), lambda match, gap: F.length(match) + F.length(gap))
        place = lambda match, end: F.struct((end - F.length(match)).alias("start"), end.alias("end"), match.alias("token"))
        return F.zip_with(matches, _running_sums(lengths), place)

    found = _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)
    return F.when(text.rlike(pattern), found).otherwise(F.array()).cast("array<struct<start:int,end:int,token:string>>")


def known_spans(text: Column) -> Column:
    """Spans of the known forms in ``text``, by start and then by kind."""
    spans = []
    for rank, (kind, pattern) in enumerate(KINDS):
        places = _places(text, pattern)
        if kind == "assign":
            places = F.filter(places, lambda p: F.length(F.regexp_extract(p["token"], ASSIGN, 2)) >= 8)
        span = lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"))
        spans.append(F.transform(places, span).cast(f"array<{SPAN}>"))
    return F.array_sort(F.concat(*spans))


def letter_costs(texts: DataFrame, even_share: float = 0.1) -> str:
    """How surprising each letter is in the words of ``texts`` after the letter before it.

    A row of 26 characters for the start of a word and for each letter before, one
    character for each letter ("a": certain).  Every text counts each of its words of
    three or more letters once.  ``even_share`` of each chance is spread evenly, so
    that words of other languages stay possible.
    """
    words = F.filter(F.split(F.lower("text"), "[^a-z]+"), lambda w: F.length(w) >= 3)
    word = texts.select(F.explode(F.array_distinct(words)).alias("word"))
    places = word.select(F.concat(F.lit(" "), "word").alias("word"), F.explode(F.sequence(F.lit(1), F.length("word"))).alias("at"))
    counted = places.groupBy(F.expr("substring(word, at, 2)").alias("pair")).count().collect()  # 702 rows at most
    counts, totals = {r["pair"]: r["count"] for r in counted}, defaultdict(int)
    for pair, n in counts.items():
        totals[pair[0]] += n
    chance = lambda a, b: (1 - even_share) * counts.get(a + b, 0) / totals[a] + even_share / 26 if totals[a] else 1 / 26
    return "".join(chr(ord("a") + round(-STEPS * log(chance(a, b)))) for a in " " + LOWER for b in LOWER)


def _log_normal_tail(z: Column) -> Column:
    """Logarithm of a bound on the chance that a normal value exceeds ``z``."""
    return F.when(z > 0, -z * z / 2).otherwise(0.0)


def _battery(encoding: tuple[str, str, str, float], token: Column, costs: str) -> Column:
    """What the tests say of ``token`` in this alphabet.

    ``uniform`` and ``serial``: logarithms of the chances that a random token is so
    uneven or so correlated.  ``ratio``: logarithm of how much likelier the token is
    as a random one than as an ordinary one.
    """
    _, _, letters, change = encoding
    surprise = _surprise(token, costs, change, 1 if letters in (letters.lower(), letters.upper()) else 2)
    token = F.lower(token) if letters == letters.lower() else token
    n = F.length(token).cast("double")
    size = float(len(letters))
    counts = F.transform(F.array(*map(F.lit, letters)), lambda c: n - F.length(F.replace(token, c, F.lit(""))))
    square = F.aggregate(counts, F.lit(0.0), lambda total, c: total + c * c)
    uneven = (square * size / n - n - (size - 1)) / (2 * (size - 1)) ** 0.5
    values = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(letters), c).cast("double"))
    mean = (size + 1) / 2
    neighbours = F.zip_with(values, F.slice(values, 2, F.length(token)), lambda a, b: F.coalesce((a - mean) * (b - mean), F.lit(0.0)))
    serial = F.aggregate(neighbours, F.lit(0.0), lambda total, x: total + x) * 12 / (size * size - 1) / F.sqrt(n)
    return F.struct(_log_normal_tail(uneven / 1.5).alias("uniform"), _log_normal_tail(F.abs(serial)).alias("serial"), (surprise - n * log(size)).alias("ratio"))


def _surprise(token: Column, costs: str, change: float, others: int) -> Column:
    """Minus the logarithm of the chance of ``token`` as words and numbers.

    ``costs`` are those of :func:`letter_costs`.  The parts change to one of ``others`` other kinds of character with chance ``change``.
    """
    places = F.transform(F.split(F.lower(token), ""), lambda c: F.instr(F.lit(LOWER), c))
    pairs = F.zip_with(
        F.concat(F.array(F.lit(0)), F.slice(places, 1, F.length(token) - 1)),
        places,
        lambda a, b: F.when(b > 0, (F.ascii(F.substring(F.lit(costs), a * 26 + b, F.lit(1))) - ord("a")) / STEPS).otherwise(0.0),
    )
    digits = F.length(F.regexp_replace(token, "[^0-9]", ""))
    kinds = F.translate(token, LOWER + UPPER + DIGITS, "a" * 26 + "A" * 26 + "0" * 10)
    changes = F.length(F.regexp_replace(kinds, "(.)\\1*", "$1")) - 1
    runs = changes * log(change / others) + (F.length(token) - 1 - changes) * log(1 - change)
    return F.aggregate(pairs, F.lit(0.0), lambda total, x: total + x) + digits * log(10) - runs


def _with_tests(tokens: DataFrame, costs: str) -> DataFrame:
    """``tokens`` with ``log_p``, the logarithm of the chance that an ordinary token looks as random as ``token``.

    An ordinary token is rarely likelier as a random one: by a factor of x in one case
    of x at most (Markov's inequality), for each alphabet.  ``log_p`` is 0 for
    tokens that are too uneven or too correlated to be random, at one in a thousand.
    """
    plain = F.regexp_replace("token", "[=_-]", "")
    tested = tokens.withColumn("plain", plain).filter(F.length("plain") >= 16)
    battery = F
    for encoding in ENCODINGS:
        battery = battery.when(F.col("plain").rlike(f"^({encoding[1]})$"), _battery(encoding, F.col("plain"), costs))
    log_p = F.least(log(len(ENCODINGS)) - F.col("battery.ratio"), F.lit(0.0))
    passed = (F.col("battery.uniform") > -6.9) & (F.col("battery.serial") > -6.9)
    return tested.withColumn("battery", battery).withColumn("log_p", F.when(passed, log_p).otherwise(0.0)).drop("plain", "battery")


def _limit(tested: DataFrame, false_share: float) -> DataFrame:
    """One row: the largest ``log_p`` at which the expected share of false finds is ``false_share``.

    Values are counted in steps of 0.1 down to -100, so the rule works on a thousand rows at most.
    """
    step = F.greatest(F.ceil(F.col("log_p") * 10), F.lit(-1000)).cast("int")
    counts = tested.groupBy(step.alias("step")).count()
    total = tested.agg(F.count("*").alias("total"))
    other = counts.select(F.col("step").alias("below"), F.col("count").alias("more"))
    up_to = counts.join(F.broadcast(other), F.col("below") <= F.col("step")).groupBy("step").agg(F.sum("more").alias("found"))
    fits = F.exp(F.col("step") / 10) * F.col("total") <= false_share * F.col("found")
    return up_to.join(F.broadcast(total)).filter(fits & (F.col("step") < 0)).agg(F.max("step").alias("limit"))


def scan_secrets(docs: DataFrame, false_share: float = 0.01) -> DataFrame:
    """(doc_id, document, known, spans) for every row of ``docs`` (doc_id, text).

    ``known`` has the spans found by form, ``spans`` also the tokens that look random
    and overlap none of them, as (start, end, rank, kind) in code points, end
    exclusive.  ``document`` is a hash of id and text.  Rows that repeat both get
    the same spans; NULL and empty texts have none.
    """
    base = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), document_key().alias("document"))
    found = store(
        base.select("doc_id", "document", known_spans(F.col("text")).alias("known"), _places(F.col("text"), TOKEN).alias("tokens")), "secrets"
    )
    tested = store(_with_tests(_free_tokens(found), letter_costs(base)), "tokens")
    limit = _limit(tested, false_share).first()["limit"]
    random = tested.filter(F.ceil(F.col("log_p") * 10) <= F.lit(limit))
    span = F.struct("start", "end", F.lit(len(KINDS)).alias("rank"), F.lit("random").alias("kind"))
    random = random.groupBy("document").agg(F.collect_list(span).cast(f"array<{SPAN}>").alias("random"))
    both = F.array_sort(F.concat("known", F.coalesce("random", F.array().cast(f"array<{SPAN}>"))))
    return found.join(broadcast_if_small(store(random, "random")), "document", "left").select("doc_id", "document", "known", both.alias("spans"))


def _free_tokens(found: DataFrame) -> DataFrame:
    """(document, start, end, token): the tokens that overlap no known span, once for each document."""
    known = F.transform("known", lambda k: F.struct(k["start"].alias("start"), k["end"].alias("end"), F.lit(None).cast("string").alias("token")))
    places = found.filter(F.size("tokens") > 0).select("document", F.inline(F.concat("tokens", known)))
    # Both windows look back, one from each end: Spark goes through all rows ahead again for each row.
    so_far = lambda order: Window.partitionBy("document").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    is_known = F.col("token").isNull()
    earlier_end = F.max(F.when(is_known, F.col("end"))).over(so_far(F.col("start")))
    next_start = F.min(F.when(is_known, F.col("start"))).over(so_far(F.col("start").desc()))
    around = places.withColumn("earlier_end", earlier_end).withColumn("next_start", next_start).filter(~is_known)
    free = (F.coalesce("earlier_end", "start") <= F.col("start")) & (F.coalesce("next_start", "end") >= F.col("end"))
    return around.filter(free).drop("earlier_end", "next_start").distinct()


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of secrets of each known form in every document, their digest, and all spans found."""
    found = scan_secrets(read_table(spark, tables_dir, "documents"))
    number = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(number(kind) for kind, _ in KINDS), F.sha2(_listed(F.col("known")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")
    )


def _with_marks(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with ``mark`` in place of each span, or of several that overlap.

    The text is put together in blocks of spans, each from its own piece of the text.
    """
    last_end = lambda some: F.coalesce(F.array_max(F.transform(some, lambda s: s["end"])), F.lit(0))

    def marked(block: Column) -> Column:
        def step(done: Column, s: Column) -> Column:
            gap = F.substring(block["piece"], done["at"] - block["at"] + 1, s["start"] - done["at"])
            new = F.when(s["start"] >= done["at"], F.concat(done["text"], gap, F.lit(mark))).otherwise(done["text"])
            return F.struct(F.greatest(done["at"], s["end"]).alias("at"), new.alias("text"))

        return F.aggregate(block["spans"], F.struct(block["at"].alias("at"), F.lit("").alias("text")), step)["text"]

    def cut(i: Column) -> Column:
        own = F.slice(spans, i + 1, BLOCK)
        piece = lambda at: F.struct(at.alias("at"), own.alias("spans"), F.substring(text, at + 1, F.greatest(last_end(own) - at, F.lit(0))).alias("piece"))
        return _let(last_end(F.slice(spans, 1, i)), piece)

    blocks = F.transform(F.transform(_block_starts(spans), cut), marked)
    return F.concat(F.array_join(blocks, ""), F.substring(text, last_end(spans) + 1, F.length(text)))


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with ``mark`` in place of every secret in ``text``; ``n_chars``, if there is one, follows the new length."""
    name = free_name(docs, "document")
    spans = free_name(docs, "spans")
    found = scan_secrets(docs).filter(F.size("spans") > 0).select(F.col("document").alias(name), F.col("spans").alias(spans))
    found = store(found.dropDuplicates([name]), "redactions")
    joined = docs.withColumn(name, document_key()).join(broadcast_if_small(found), name, "left")

    rebuilt = _with_marks(F.col("text"), F.col(spans), mark)
    text = F.when(F.col(spans).isNotNull(), rebuilt).otherwise(F.col("text"))
    redacted = joined.withColumn("text", text)
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.when(F.col(spans).isNotNull(), F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return redacted.select(*docs.columns)
