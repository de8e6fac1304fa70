"""Finding and removing personal data.

Addresses and numbers are found by their form.  The words around them can give a
person away too: a word that keeps returning in the texts of one address, and
hardly anywhere else, tells whose address it was.  What counts is how many bits
are still missing to name the entity once the word is known.  Words that leave at
most ``GENERALISE`` bits open are replaced by a label, those that leave at most
``REMOVE`` are taken out.

A word seen once beside an address proves little.  How often such a word returns
with the same address is estimated from the corpus, and a first sighting counts
only that much.  Near copies of a text count as one sighting.

Everything runs as DataFrame expressions.  Hashes of the entities are kept, not
the entities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmgrid.llm.spans import listed, matches
from filmgrid.sources.tables import read_table
from filmgrid.workspace import land

#: Kinds in the order in which spans with the same start are listed.  Repetitions
#: are possessive and starts are tied to word starts, so long runs take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Text without any of these characters has none of the kind.
SIGNS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
TERM = r"\p{L}[\p{L}\p{M}'-]{2,}+"

#: Bits left open on the entity by words that are generalised, and by those that are removed.
GENERALISE = 1.0
REMOVE = 0.2
#: A word in more than this share of all texts (and in more than ``COMMON_TEXTS``) is common: it is counted only with
#: entities in at least half as many texts.  There are at most 100 times as many common words as a text has words.
COMMON_SHARE = 0.01
COMMON_TEXTS = 100
#: Sketches by which near copies are told from other texts.
SKETCHES = 4


def _is_address(value: Column) -> Column:
    """Four numbers of at most 255."""
    return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", "").try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    """14 to 19 digits with a valid check digit."""
    digits = F.translate(value, " -", "")

    def weigh(total: Column, place: Column) -> Column:
        digit = F.substr(digits, -place, F.lit(1)).try_cast("int")
        twice = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(place % 2 == 0, twice).otherwise(digit)

    luhn = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), weigh) % 10 == 0
    return F.when(F.length(digits).between(14, 19), luhn).otherwise(False)


def _is_phone(value: Column) -> Column:
    return F.regexp_count(value, F.lit("[0-9]")).between(10, 15)


CHECKS = {"email": lambda value: F.lit(True), "ip": _is_address, "card": _is_card, "phone": _is_phone}

_SPAN = "struct<start: long, rank: int, end: long, kind: string, value: long>"


def _spans_of(text: Column, rank: int, kind: str) -> Column:
    valid = F.filter(matches(text, PATTERNS[kind]), lambda m: CHECKS[kind](m["value"]))
    spans = F.transform(valid, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"),
        F.xxhash64(m["value"]).alias("value"),
    ))
    return F.when(text.contains(SIGNS[kind]), spans).otherwise(F.array().cast(f"array<{_SPAN}>"))


def entity_spans(text: Column) -> Column:
    """Valid addresses and numbers of a text: start, rank of the kind, end, kind and hash of the value."""
    kinds = [_spans_of(text, rank, kind) for rank, kind in enumerate(PATTERNS)]
    return F.when(text.rlike("[@0-9]"), F.array_sort(F.concat(*kinds))).otherwise(F.array().cast(f"array<{_SPAN}>"))


def placed_terms(texts: DataFrame) -> DataFrame:
    """Every word of each text (``row``, ``text``) with its place: ``row``, ``term``, ``start``, ``end``."""
    pairs = F.arrays_zip(
        F.split("text", TERM, -1).alias("gap"), F.regexp_extract_all("text", F.lit(TERM), F.lit(0)).alias("value")
    )
    end = F.sum(F.length("pair.gap") + F.length("pair.value")).over(Window.partitionBy("row").orderBy("pos"))
    return (
        texts.select("row", F.posexplode(pairs).alias("pos", "pair"))
        .where("pair.value IS NOT NULL")
        .select("row", F.lower("pair.value").alias("term"), (end - F.length("pair.value")).alias("start"), end.alias("end"))
    )


def distinct_terms(text: Column) -> Column:
    """The different words of a text, in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), F.lower))


def term_counts(texts: DataFrame) -> DataFrame:
    """In how many different ``texts`` each word stands: ``term``, ``n_term``.

    Equal texts are told by their hash, so that each text's different words are
    shuffled and not the text.  Words hold no spaces.
    """
    listed_terms = F.array_join(distinct_terms(F.col("text")), " ").alias("terms")
    different = texts.select(F.xxhash64("text").alias("context"), listed_terms).distinct()
    terms = different.select(F.explode(F.split("terms", " ")).alias("term")).where("term != ''")
    return terms.groupBy("term").agg(F.count("*").alias("n_term"))


def text_sketches(words: DataFrame) -> DataFrame:
    """Each text's ``sketches``: hashes of its words, at least one of which near copies nearly always share."""
    least = [F.min(F.xxhash64("term", F.lit(i))) for i in range(2 * SKETCHES)]
    pairs = [F.xxhash64(a, b) for a, b in zip(least[::2], least[1::2])]
    return words.groupBy("row").agg(F.array(*pairs).alias("sketches"))


def close_pairs(values: DataFrame, words: DataFrame) -> DataFrame:
    """Pairs ``entity``, ``term`` that share at least half of the term's texts, with the term's ``n_term``.

    No other pair can leave one bit or less.

    ``values`` has ``row``, ``context`` (the text), ``entity`` and ``n`` (texts the
    entity stands in), ``words`` has ``row``, ``term`` and ``n_term``.
    """
    first = values.groupBy("context").agg(F.min("row").alias("row")).select("row")
    return (
        values.join(first, "row")
        .join(words, "row")
        .where("2 * n >= n_term")
        .groupBy("entity", "term", "n_term")
        .agg(F.count("*").alias("texts"))
        .where("2 * texts >= n_term")
        .select("entity", "term", "n_term")
    )


def terms_together(held: DataFrame) -> DataFrame:
    """In how many texts a term stands with an entity, and in how many others: ``entity``, ``term``, ``n_both``, ``n_other``.

    ``held`` has the ``entity``, ``context`` (the text), its ``sketches``, a
    ``term`` for each term of a text that holds an entity, and the number of
    texts the term stands in (``n_term``).  Near copies count once in ``n_both``.
    """
    apart = F.least(*[F.countDistinct(F.col("sketches")[i]) for i in range(SKETCHES)])
    return (
        held.groupBy("entity", "term", "n_term")
        .agg(apart.alias("n_both"), F.countDistinct("context").alias("texts"))
        .select("entity", "term", "n_both", (F.col("n_term") - F.col("texts")).alias("n_other"))
    )


def return_rate(together: DataFrame) -> float:
    """How often a term seen with an entity is seen with it again: its share among terms seen twice."""
    again, sightings = together.where("n_both + n_other = 2").agg(
        F.sum(F.when(F.col("n_both") == 2, 2)), F.sum("n_both")
    ).first()
    return (again or 0) / sightings if sightings else 0.0


def bits_left(n_both: Column, n_other: Column, rate: float) -> Column:
    """Bits missing to name the entity once the term is known; null where nothing speaks for the entity."""
    return -F.log2((n_both - 1 + rate) / (n_both + n_other))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of each document.

    ``docs`` has ``doc_id`` and ``text``.  Returns one row per input row:
    ``doc_id``, ``entities`` and ``terms``, arrays of spans (``start``, ``end``
    exclusive, ``kind``) in text order.  Terms have kind ``term`` (to be replaced
    by a label) or ``removed``.  Null and empty texts have none.  Other columns
    are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    spans = texts.withColumn("spans", entity_spans(F.col("text")))
    found = land(
        spans.select(
            "doc_id",
            "spans",
            F.when(F.size("spans") > 0, F.col("text")).alias("text"),
            F.xxhash64("text").alias("context"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "personal_data",
    )
    holders = found.where("text IS NOT NULL")
    words = land(holders.select("row", F.explode(distinct_terms(F.col("text"))).alias("term")), "terms")
    # Only the words of holders are looked up; both counts are spread by word, so that joining them moves nothing.
    near = term_counts(holders).withColumnRenamed("n_term", "n_near")
    counts = land(term_counts(texts).join(near, "term"), "term_counts")
    total = found.select("context").distinct().count()
    limit = max(COMMON_SHARE * total, COMMON_TEXTS)
    common = counts.where(F.col("n_term") > limit).select("term", "n_term")

    # Only entities and terms seen in several texts are paired, and of the terms only those
    # that stand in holders at least half the time; no other pair can leave one bit or less.
    values = holders.select("row", "context", F.explode(F.array_distinct(F.transform("spans", lambda s: s["value"]))).alias("entity"))
    recurring = values.groupBy("entity").agg(F.countDistinct("context").alias("n")).where("n > 1")
    telling = counts.where((F.col("n_term") <= limit) & F.expr("2 * n_near >= n_term")).select("term", "n_term")
    rare = land(words.join(F.broadcast(common), "term", "left_anti").join(telling, "term").select("row", "term", "n_term"), "rare_terms")
    held = values.join(recurring.select("entity"), "entity").join(rare.where("n_term > 1"), "row")

    # Common words can only point to entities that are frequent themselves, of which there are few.
    frequent = land(recurring.where(2 * F.col("n") > limit), "frequent_entities")
    most = frequent.agg(F.max("n")).first()[0] or 0
    often = values.join(F.broadcast(frequent), "entity")
    familiar = words.join(F.broadcast(common.where(F.col("n_term") <= 2 * most)), "term").select("row", "term", "n_term")
    close = land(close_pairs(often, familiar), "close_pairs")
    beside = words.join(F.broadcast(close.select("term").distinct()), "term").select("row", "term")
    held_common = often.drop("n").join(beside, "row").join(F.broadcast(close), ["entity", "term"])
    held = held.unionByName(held_common)
    together = land(terms_together(held.join(text_sketches(words), "row")), "terms_together")
    rate = return_rate(together)
    left = bits_left(F.col("n_both"), F.col("n_other"), rate)
    pairs = together.select("entity", "term", left.alias("bits")).where(F.col("bits") <= GENERALISE)
    once = rare.where("n_term = 1").select("row", "term", bits_left(F.lit(1), F.lit(0), rate).alias("bits"))
    kind = F.when(F.min("bits") <= REMOVE, "removed").otherwise("term")
    revealed = land(
        held.join(pairs, ["entity", "term"])
        .select("row", "term", "bits")
        .unionByName(once.where(F.col("bits") <= GENERALISE))
        .groupBy("row", "term")
        .agg(kind.alias("kind")),
        "revealing_terms",
    )
    # Words are placed only in the texts that hold a revealing one.
    terms = (
        placed_terms(holders.join(revealed, "row", "left_semi"))
        .join(revealed, ["row", "term"])
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("start", "end", "kind"))).alias("terms"))
    )
    outside = F.filter("terms", lambda t: ~F.exists("spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    entities = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return found.join(terms, "row", "left").select(
        "doc_id",
        entities.alias("entities"),
        F.coalesce(outside, F.array().cast("array<struct<start: long, end: long, kind: string>>")).alias("terms"),
    )


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets, or by nothing for ``removed`` ones."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text"))

    def step(done: Column, span: Column) -> Column:
        before = F.substr(text, (done["at"] + 1).cast("int"), F.greatest(span["start"] - done["at"], F.lit(0)).cast("int"))
        label = F.when(
            (span["kind"] == "removed") | (span["start"] < done["at"]), ""
        ).otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        return F.struct(
            F.greatest(span["end"], done["at"]).alias("at"), F.concat(done["text"], before, label).alias("text")
        )

    return F.aggregate(
        F.array_sort(spans), start, step, lambda done: F.concat(done["text"], F.substr(text, (done["at"] + 1).cast("int")))
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the ``documents`` table of ``folder``: counts by kind, and where it stands."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    kinds = F.transform("entities", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in PATTERNS]
    ranked = F.array_sort(
        F.concat("entities", "terms"),
        lambda a, b: F.when(a["start"] < b["start"], -1).when(a["start"] > b["start"], 1).otherwise(0),
    )
    return found.select("doc_id", *counts, F.sha2(listed(F.col("entities")), 256).alias("base_sha256"), listed(ranked).alias("spans"))
