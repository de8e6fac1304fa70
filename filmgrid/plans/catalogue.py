"""The film catalogue: landed documents -> parsed, quarantined and clean tables.

The expensive steps are done once per catalogue and landed as Parquet in the
shared folder: parsing every body (one JSON parse per document) and the
clean table (one shuffle by film id).  Every result reads those landed
tables, so analyses never re-parse JSON or re-run the de-duplication.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from filmgrid.operators.cleaning import clean_movies, clean_values, latest_movies
from filmgrid.operators.flatten import flatten_documents
from filmgrid.sources import documents, tables
from filmgrid.workspace import folder_state, land


_SESSION_CATALOGUES: dict[tuple, "Catalogue"] = {}


class Catalogue:
    """Lazily built, landed-once tables of one collection of landed documents.

    ``docs`` is a DataFrame shaped like movie_docs; ``root`` overrides the
    shared landing folder (by default the session's checkpoint folder).
    """

    def __init__(self, docs: DataFrame, root: str | None = None):
        self.docs = docs
        self.root = root

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, root: str | None = None) -> "Catalogue":
        """The catalogue of ``{folder}/movie_docs.parquet``, landed once per session.

        Later calls for the same folder in the same session reuse the landed
        tables as long as the input files are the same, so every result of a
        session reads one materialised clean table.
        """
        docs = tables.movie_docs(spark, folder)
        files = folder_state(spark, f"{folder.rstrip('/')}/movie_docs.parquet")
        key = (spark.sparkContext.applicationId, id(spark), folder.rstrip("/"), root, files)
        cached = _SESSION_CATALOGUES.get(key)
        if cached is None:
            cached = _SESSION_CATALOGUES[key] = cls(docs, root)
        return cached

    @cached_property
    def landed(self) -> DataFrame:
        """Parsed and quarantined rows, one per distinct doc_id, landed as Parquet."""
        return documents.land_parsed(self.docs, self.root)

    @property
    def parsed(self) -> DataFrame:
        return documents.load_documents(self.landed)

    @property
    def rejected(self) -> DataFrame:
        return documents.rejected_documents(self.landed)

    @property
    def flat(self) -> DataFrame:
        return flatten_documents(self.parsed)

    @property
    def values(self) -> DataFrame:
        return clean_values(self.flat)

    @cached_property
    def clean(self) -> DataFrame:
        """The clean film table, materialised once as Parquet."""
        return land(clean_movies(self.values), "clean_movies", self.root)

    @property
    def latest(self) -> DataFrame:
        return latest_movies(self.values)
