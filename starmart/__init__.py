"""starmart: a Spark-native batch engine for a visitor-arrivals star schema.

Raw arrival records (Parquet), city demographics (semicolon CSV), city
temperature histories (comma CSV) and SAS ``proc format`` code lists are turned
into nine staged Parquet tables: one fact table, five dimensions and three code
tables. Every step is a DataFrame plan that Catalyst optimises; no source row
passes through the Python driver.

Subpackages:

* ``functions`` - lenient column conversions and label-entry parsing.
* ``operators`` - reusable DataFrame operators (renames, dense ids, checks,
  line slicing, graph linkage).
* ``sources`` / ``sinks`` - readers and writers for files and catalog tables.
* ``plans`` - table builders and analytic plans over the star schema.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
* ``jobs`` - the staging and loading jobs and the command-line entry point.
* ``queries`` - one function per named query, taking ``(spark, data_root)``.
"""

__version__ = "0.1.0"
