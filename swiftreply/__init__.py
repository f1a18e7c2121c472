"""swiftreply: accepted-answer response-speed analytics for Q&A forum data on Spark.

The library answers one question over a forum's posts and users -- which users
write accepted answers fastest -- together with the loading, validation,
distribution and streaming jobs around it.  Every job is a lazy Spark plan built
from DataFrame and SQL functions; rows never pass through the Python driver.

Layout:

* ``functions``  column expressions (strict date and integer parsing, tags, TSV fields)
* ``sources``    catalog/Parquet tables and the raw XML dump reader
* ``operators``  DataFrame -> DataFrame steps (pairs, delays, owner stats, ranking,
                 data-quality reports, distributions, per-tag statistics)
* ``sinks``      staging, single-file TSV export, named tables, keyed upserts
* ``plans``      whole jobs: the SQL statement, the catalog job, the dump job
* ``streaming``  jobs over the post change feed with Structured Streaming
"""

__version__ = "0.1.0"
