"""revlens: review analytics and recommendation as Spark DataFrame and Spark ML jobs.

Subpackages:

- ``sources``: declared schemas, table loading, ingest jobs and file formats.
- ``functions``: column expressions shared by the jobs (hash buckets, text cleaning, check-in parsing).
- ``operators``: reusable DataFrame operators (deduplication, top-k, numbering, features, text, graph).
- ``plans``: the user-level jobs, each a function of ``(spark, root)`` over a folder of tables.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
