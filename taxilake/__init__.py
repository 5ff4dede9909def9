"""taxilake: batch and streaming analytics over yellow-cab trip records on PySpark.

The package is organised by role:

* ``sources``   readers for trip layouts, keyed JSON and CSV lookups, file listings and run logs;
* ``functions`` column expressions (month tokens, path parts, key checks, size units);
* ``operators`` reusable DataFrame -> DataFrame steps (cleaning, dimensions, joins, layout planning, statistics);
* ``plans``     end-to-end jobs, one function per report, each taking ``(spark, data_dir)``;
* ``streaming`` Structured Streaming versions of ingest and the running reports.

Every operator returns a lazy DataFrame; nothing collects fact rows to the driver. Tip reports run
over clean trips, the cleaned month-partitioned store, or a tip rollup of either.
"""

__version__ = "0.1.0"
