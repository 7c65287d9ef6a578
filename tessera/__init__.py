"""tessera: a PySpark toolkit for loading and modelling a drug-sales reporting warehouse.

The package is a library of functions from DataFrames to DataFrames, with I/O only at
the edges:

* ``tessera.sources``   file, catalog and JDBC readers and writers, bronze snapshots,
                         schema discovery and JSON seed loading
* ``tessera.streaming`` incremental file and table ingestion with Structured Streaming
* ``tessera.functions`` column expressions shared by the models (hash keys, month
                         arithmetic, access codes, batch numbers)
* ``tessera.operators`` generic table operators: keyed upsert, latest-per-key, group
                         maxima, null-safe joins, wildcard expansion, id assignment,
                         recursive lineage, seeded sampling
* ``tessera.plans``     the mart (silver/gold city sales, reporting line, link tables),
                         report views, run-history analytics, SQL jobs and generators
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
