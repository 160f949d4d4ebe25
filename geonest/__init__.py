"""geonest: nested registry documents to typed tables and analytics, on Spark.

The package turns nested agglomeration documents (from REST responses, stored
snapshots, NDJSON batches, CSV files, topic records and job logs) into typed
DataFrames, loads them into catalog, lake and JDBC destinations, and answers
analytical queries over them.  Every operator is a DataFrame-to-DataFrame
function; nothing collects table data to the driver.

Sub-packages:

* ``sources``    -- readers and decoders for each raw input
* ``functions``  -- column expressions (strict JSON typing, text normalisation)
* ``operators``  -- generic table operators (flatten, nest, top-k, cube, ...)
* ``plans``      -- the jobs, each a function of ``(spark, data_dir)``
* ``streaming``  -- Structured Streaming ingest and stateful jobs
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    # Python helpers (pandas UDFs, per-partition callbacks) are pickled by
    # value, so executors run them without having the package installed.
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
