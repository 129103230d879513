"""Named queries: one function per query, each taking ``(spark, data_root)``.

``data_root`` is a folder holding the raw inputs as Parquet data sets
(``arrivals``, ``demographics``, ``temperatures``, ``label_files``; see
:mod:`starmart.sources.inputs`). Queries that write (staging, loads,
streams) write under a new folder inside the session's shared checkpoint
folder (``spark.checkpoint.dir``), never inside ``data_root``.
"""
