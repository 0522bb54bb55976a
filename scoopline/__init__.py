"""scoopline: branch-order ETL for an ice-cream chain, as Spark DataFrame jobs.

The library turns hand-filled order sheets and headed order files into
validated relational tables, checks keys and role rules over whole tables,
and replays order and delivery changes through the order state machine.

Layout:

* ``functions``  column-level helpers (text match form, quantities, dates,
  string similarity).
* ``sources``    readers and writers (sheet uploads, order files, master
  CSVs, clean-sheet CSVs, table snapshots, JDBC).
* ``operators``  table-in, table-out jobs (matching, sheet parsing,
  integrity checks, people and order loading, order lifecycle, reports).
* ``plans``      end-to-end pipelines and the named jobs that read a folder
  of Parquet tables.
* ``streaming``  Structured Streaming versions of the ingest and replay jobs.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so that Python workers that
    do not have the package installed can still run its vectorized UDFs."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
