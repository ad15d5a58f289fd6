"""tabloop: the tabular data-science loop on Spark.

Load, clean, impute, profile, build features, run statistical diagnostics,
train, evaluate, explain and score models, as DataFrame operators and Spark ML
stages that Catalyst plans and Spark executes at cluster scale.

Layout
------
- ``sources``    readers and writers: declared-schema tables, delimited files,
                 JDBC, the catalogue, stored tables that are reused.
- ``functions``  column expressions: text cleaning, list parsing, calendar
                 and cyclic encodings, bands and bins.
- ``operators``  DataFrame -> DataFrame building blocks: cleaning, imputation,
                 profiling, joins, time series, statistics, sampling, metrics.
- ``ml``         model fitting, search, evaluation and persisted bundles.
- ``plans``      domain jobs that compose the operators over the project tables.
- ``streaming``  Structured Streaming jobs over arriving files.
"""

__version__ = "0.1.0"
