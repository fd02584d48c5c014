"""encore: item-based song recommendation on Spark.

The package validates and audits play logs, aggregates them into a
listener-by-song interaction table, finds exact cosine neighbours between
songs, ranks unheard songs for every listener at once (with a popularity
fallback) and measures quality by exact leave-one-out evaluation.

Layout:

- ``sources``   readers for the play log, landed CSV rows and catalogue tables
- ``functions`` column expressions shared by the operators (parsing, validity)
- ``operators`` DataFrame -> DataFrame building blocks
- ``plans``     whole jobs over a folder of tables, one function per query
- ``streaming`` Structured Streaming versions of the incremental jobs
"""

from encore.plans.model import ItemModel

__all__ = ["ItemModel"]
