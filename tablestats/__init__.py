"""tablestats: cleaning, summarizing and testing large tables on Spark.

The package is a set of plain functions from DataFrames to DataFrames:

* ``sources``   - readers and writers for the delivered file formats;
* ``functions`` - column expressions (calendar, text mining, geodesy, colour);
* ``operators`` - reusable table operators (summaries, ranks, joins, tests,
  series smoothing, classifiers);
* ``plans``     - the batch jobs, one function per report;
* ``streaming`` - the same reports kept current over arriving files.

Every operator is lazy: it declares a plan and leaves the action to the caller.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
