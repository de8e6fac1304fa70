"""Finding secrets: passwords, access keys and tokens left in texts.

Secrets are found by their form, and by how random they look.  For the latter,
two models give the probability of each character after the one before: one is
trained on random strings, the other on ordinary words and identifiers.  A long
word is a secret when the first model makes it much more likely than the second.

The training samples come with labels.  By default they are taken from the texts
themselves: values found by their form are random, all other words ordinary.
Everything runs as DataFrame expressions, and no secret is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmgrid.llm.spans import MATCHES, bound, listed, matches
from filmgrid.sources.tables import read_table

#: The first group quickly passes over places where no name can start.
ASSIGN = (
    r"(?=[PpSsTtAa][AaEeOoPp])(?i:(password|passwd|secret|token|api_?key))"
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
#: Fewest characters of an assigned value, and of a word judged by its randomness.
SHORTEST = 12
LONG_WORD = f"[A-Za-z0-9+/_=-]{{{SHORTEST},}}"
#: Fewest characters of a word used for training.
SHORTEST_SAMPLE = 4

#: Characters told apart: letters (upper and lower case alike) and digits.
#: State 0 stands for all others, which only start a new word.
USED = 36
STATES = USED + 1
#: Share of the random model that takes all characters as equally likely, whatever its samples are made of.
EVEN_SHARE = 0.5
#: Least log-likelihood ratio, in bits: a secret is taken to be rarer than one word in 2 ** 20.
LEAST_RATIO = 20.0


def _none(kind: str) -> Column:
    return F.array().cast(kind)


def _assigned_value(match: Column) -> Column:
    return F.regexp_extract(match, ASSIGN, 2)


def labelled_words(texts: DataFrame) -> DataFrame:
    """Distinct words of ``text`` with a label: ``word``, ``secret`` (found by its form)."""
    values = F.transform(matches(F.col("text"), ASSIGN), lambda m: _assigned_value(m["value"]))
    assigned = texts.select(F.explode(F.filter(values, lambda v: F.length(v) >= SHORTEST)).alias("word"), F.lit(True).alias("assigned"))
    every = F.regexp_extract_all("text", F.lit(f"[A-Za-z0-9]{{{SHORTEST_SAMPLE},}}"), F.lit(0))
    words = texts.select(F.explode(every).alias("word"), F.lit(False).alias("assigned"))
    # Each part of the texts drops its repeated words before they are shuffled, and only distinct words are labelled.
    distinct = words.unionByName(assigned).groupBy("word").agg(F.max("assigned").alias("assigned"))
    secret = (F.col("assigned") | F.col("word").rlike(f"{HEX}|{ACCESS}")) & F.col("word").rlike("[A-Za-z]")
    return distinct.select("word", secret.alias("secret"))


def _states(word: Column) -> Column:
    """State of each character: 1 to 26 for letters, 27 to 36 for digits."""
    plain = F.regexp_replace(F.lower(word), "[^a-z0-9]", " ")
    return F.transform(
        F.split(plain, "(?!^)"),
        lambda c: F.when(c >= "a", F.ascii(c) - 96).when(c >= "0", F.ascii(c) - 21).otherwise(0),
    )


def transition_ratios(samples: DataFrame) -> DataFrame:
    """One row with ``ratios``: bits by which each pair of characters speaks for a random string.

    ``samples`` has ``word`` and ``secret``.  Pairs are placed by first, then
    second character.  Without samples all characters count as equally likely.
    """
    def pairs(states: Column) -> Column:
        before = lambda i: F.when(i == 0, 0).otherwise(F.get(states, i - 1))
        return F.transform(states, lambda s, i: before(i) * STATES + s)

    counts = (
        samples.select("secret", F.explode(bound(_states(F.col("word")), pairs)).alias("pair"))
        .groupBy("pair")
        .agg(F.count_if("secret").alias("random"), F.count_if(~F.col("secret")).alias("ordinary"))
    )
    every = samples.sparkSession.range(STATES * STATES).select(F.col("id").cast("int").alias("pair"))
    first = F.floor(F.col("pair") / STATES)
    same_first = Window.partitionBy(first)
    # At most STATES * STATES rows on both sides.  Totals are taken from them, so that the samples are counted once.
    known = every.join(F.broadcast(counts), "pair", "left").select(
        "*", F.sum("random").over(same_first).alias("all_random"), F.sum("ordinary").over(same_first).alias("all_ordinary")
    )
    n = {c: F.coalesce(c, F.lit(0)) for c in ("random", "ordinary", "all_random", "all_ordinary")}
    random = EVEN_SHARE / USED + (1 - EVEN_SHARE) * (n["random"] + 1) / (n["all_random"] + USED)
    ordinary = (n["ordinary"] + 1) / (n["all_ordinary"] + USED)
    return (
        known.select("pair", F.when(F.col("pair") % STATES == 0, 0.0).otherwise(F.log2(random / ordinary)).alias("bits"))
        .agg(F.array_sort(F.collect_list(F.struct("pair", "bits"))).alias("sorted"))
        .select(F.transform("sorted", lambda p: p["bits"]).alias("ratios"))
    )


def randomness(word: Column, ratios: Column) -> Column:
    """Log-likelihood ratio of a word, in bits: above 0 where it looks more like a random string."""
    start = F.struct(F.lit(0).alias("before"), F.lit(0.0).alias("bits"))

    def step(done: Column, state: Column) -> Column:
        bits = done["bits"] + F.get(ratios, done["before"] * STATES + state)
        return F.struct(state.alias("before"), bits.alias("bits"))

    return F.aggregate(_states(word), start, step, lambda done: done["bits"])


def _spans(found: Column, kind: str) -> Column:
    rank = KINDS.index(kind)
    return F.transform(
        found, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"))
    )


def find_secrets(docs: DataFrame, samples: DataFrame | None = None) -> DataFrame:
    """Secrets of each document.

    ``docs`` has ``doc_id`` and ``text``; ``samples`` (``word``, ``secret``) are
    labelled training words, by default those of the texts.  Returns one row per
    input row: ``doc_id`` and ``secrets``, spans (``start``, ``end`` exclusive,
    ``kind``) in text order.  Values given to a password, secret, token or key
    have kind ``assign``, access keys ``access``, long hexadecimal numbers
    ``hex``; other words that look random have kind ``random`` and never overlap
    those.  Null and empty texts have none.  Repeated rows each get their
    spans, texts may have any length, and other columns are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    learnt = transition_ratios(labelled_words(texts) if samples is None else samples)
    # STATES * STATES numbers, whatever the size of the corpus.
    text, ratios = F.col("text"), F.lit(learnt.first()["ratios"])

    def looks_random(value: Column) -> Column:
        return value.rlike("[A-Za-z]") & ~value.rlike(f"{HEX}|{ACCESS}") & (randomness(value, ratios) >= LEAST_RATIO)

    def between(assigned: Column) -> Column:
        """Random words in the text before, between and after assigned values."""

        def piece(part: Column, i: Column) -> Column:
            shift = F.when(i == 0, 0).otherwise(F.get(assigned, i - 1)["end"])
            # Only texts that hold a random word are searched for its place.
            long = F.filter(F.split(part, " "), lambda w: F.length(w) >= SHORTEST)
            held = F.exists(long, lambda w: F.exists(F.regexp_extract_all(w, F.lit(LONG_WORD), F.lit(0)), looks_random))
            words = F.when(held, matches(part, LONG_WORD)).otherwise(_none(MATCHES))
            return F.transform(
                F.filter(words, lambda m: looks_random(m["value"])),
                lambda m: F.struct((m["start"] + shift).alias("start"), (m["end"] + shift).alias("end")),
            )

        parts = F.when(F.size(assigned) > 0, F.split(text, ASSIGN, -1)).otherwise(F.array(text))
        return F.flatten(F.transform(parts, piece))

    def every_kind(assigned: Column) -> Column:
        valid = F.filter(assigned, lambda m: F.length(_assigned_value(m["value"])) >= SHORTEST)
        return F.array_sort(
            F.concat(
                _spans(valid, "assign"),
                _spans(F.when(text.contains("AKIA"), matches(text, ACCESS)).otherwise(_none(MATCHES)), "access"),
                _spans(matches(text, HEX), "hex"),
                _spans(between(assigned), "random"),
            )
        )

    found = bound(matches(text, ASSIGN), every_kind)
    secrets = F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return texts.select("doc_id", secrets.alias("secrets"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the ``documents`` table of ``folder``: counts by kind, and where they stand."""
    # Filters on the results must not run the search again.
    found = find_secrets(read_table(spark, folder, "documents")).select("doc_id", F.explode(F.array("secrets")).alias("secrets"))
    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    by_form = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *counts, F.sha2(listed(by_form), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
