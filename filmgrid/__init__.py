"""Spark-native film-catalogue analytics.

Landed JSON documents from a film-metadata web service are parsed, flattened
and cleaned into one typed film table; rankings, searches, aggregates and
chart datasets are computed over it, and the fetch log is audited.  Every step
is a Spark DataFrame job, so the same code runs on a laptop or a cluster.
"""
