"""changeflow: turn streams of row changes into correct tables with Spark.

The package is organised by the kind of work:

- ``sources``: reading landed change feeds, start-up positions and the source catalogue.
- ``functions``: column expressions (type mapping, temporal rendering, cell byte layouts, JSON text).
- ``operators``: DataFrame-to-DataFrame operators (decode, compact, apply, bulk load, cells, routing).
- ``plans``: ready-made jobs that bind the operators to concrete tables.
- ``streaming``: the same operators driven by Structured Streaming with checkpointed state.
- ``sinks``: publishing tables, quarantine output and external writers.
"""

UPSERT = "UPSERT"
DELETE = "DELETE"

__all__ = ["UPSERT", "DELETE"]
