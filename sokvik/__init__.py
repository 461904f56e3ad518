"""sokvik: ingest, index and search a collection of report documents with Spark.

The library turns raw report archives, scanned-catalogue pages and page texts into one
deduplicated document table, keeps a positional full-text index of that table as plain
DataFrames (search documents, postings, field statistics), and answers boolean, phrase,
proximity, wildcard, fuzzy and range searches with Swedish analysis, BM25 ranking, facets,
paging and highlighted excerpts.

Layout:

- ``sokvik.sources``: explicit table schemas, archive and HTML readers, the document sink.
- ``sokvik.functions``: Column-level helpers (text cleaning, keys, the Swedish analyser).
- ``sokvik.operators``: DataFrame-to-DataFrame operators (index, matching, scoring, facets,
  sorting, highlighting, ingest steps).
- ``sokvik.plans``: whole jobs over the stored tables, each taking ``(spark, base_dir)``.
- ``sokvik.streaming``: the incremental refresh and the request-log search stream.
"""

__version__ = "0.1.0"
