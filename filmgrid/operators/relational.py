"""The clean films as linked tables for a database: films, one table of names per kind, and the links between them.

Names keep their number from run to run: names of an earlier run are taken over
as they are, and only new ones are numbered.  A number is made of the name's
bucket and its place among the new names there, so numbering needs no order over
all names and a repeated task gives the same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Kind of each role; people are one kind, whatever they did for a film.
KINDS = {
    "genre": "genre", "company": "company", "country": "country", "language": "language",
    "cast": "person", "crew": "person", "collection": "collection",
}
LISTS = {
    "genre": "genres", "company": "production_companies", "country": "production_countries",
    "language": "spoken_languages", "cast": "credits.cast", "crew": "credits.crew",
}
ENTITIES = "kind string, name string, entity_id long"
BUCKETS = 4096
#: Names with more than one link in so many are joined by broadcast; there are fewer of them than this.
COMMON = 1000


def _entries(role: str, items: Column) -> Column:
    """Entries of a list as links, each with its place in the list."""
    job = (lambda e: e["job"]) if role == "crew" else (lambda e: F.lit(None).cast("string"))
    links = F.transform(items, lambda e, i: F.struct(
        F.lit(role).alias("role"), job(e).alias("job"), e["name"].alias("name"), (i + 1).cast("int").alias("position")
    ))
    return F.coalesce(links, F.array().cast("array<struct<role:string,job:string,name:string,position:int>>"))


def film_links(documents: DataFrame) -> DataFrame:
    """``id, role, job, name, position, kind`` of everything named in parsed documents, one per film.

    Entries without a name are skipped but count for the position; a repeated
    entry is one link, at its first position.
    """
    lists = [_entries(role, F.col(column)) for role, column in LISTS.items()]
    lists.append(_entries("collection", F.array("belongs_to_collection")))
    kind = F.create_map(*[F.lit(x) for pair in KINDS.items() for x in pair])
    return (
        documents.select("id", F.explode(F.concat(*lists)).alias("link"))
        .select("id", "link.*")
        .where("name <> ''")
        .groupBy("id", "role", "job", "name")
        .agg(F.min("position").alias("position"))
        .withColumn("kind", kind[F.col("role")])
    )


def numbered_entities(links: DataFrame, earlier: DataFrame) -> DataFrame:
    """``kind, name, entity_id`` of all names: those of ``earlier`` unchanged, then the new ones of ``links``."""
    place = F.pmod(F.xxhash64("kind", "name"), F.lit(BUCKETS))
    new = links.select("kind", "name").distinct().join(earlier, ["kind", "name"], "left_anti").withColumn("bucket", place)
    used = earlier.groupBy("kind", F.pmod("entity_id", F.lit(BUCKETS)).alias("bucket")).agg(
        F.max(F.floor(F.col("entity_id") / BUCKETS)).alias("used")
    )
    nth = F.row_number().over(Window.partitionBy("kind", "bucket").orderBy("name")) + F.coalesce("used", F.lit(0))
    numbered = new.join(used, ["kind", "bucket"], "left").select(
        "kind", "name", (nth * BUCKETS + F.col("bucket")).cast("long").alias("entity_id")
    )
    return earlier.select("kind", "name", "entity_id").unionByName(numbered)


def with_entities(links: DataFrame, entities: DataFrame) -> DataFrame:
    """Links with the ``entity_id`` of their name, or NULL where ``entities`` lacks it.

    A genre or language may hold a large share of all links, so names that
    common never gather in one task.
    """
    counts = links.groupBy("kind", "name").agg(F.count("*").alias("n"))
    total = links.agg(F.count("*").alias("total"))
    common = counts.join(F.broadcast(total), F.col("n") * COMMON > F.col("total")).select("kind", "name")
    common = F.broadcast(entities.join(F.broadcast(common), ["kind", "name"]))
    columns = ["id", "role", "job", "name", "position", "entity_id"]
    rest = links.join(common, ["kind", "name"], "left_anti").join(entities, ["kind", "name"], "left")
    return links.join(common, ["kind", "name"]).select(columns).unionByName(rest.select(columns))


def broken_links(links: DataFrame, films: DataFrame) -> DataFrame:
    """Links whose film or entity is missing."""
    return links.where("entity_id IS NULL").unionByName(links.join(films, "id", "left_anti"))
