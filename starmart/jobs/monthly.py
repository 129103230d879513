"""Refresh of one reporting month of a month-partitioned fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.star import FACT_SOURCE_COLUMNS, fact_visit_expressions


def refresh_reporting_month(arrivals: DataFrame, table_path: str, year: int, month: int) -> DataFrame:
    """Replace one month of a fact table with folders ``report_year=<y>/report_month=<m>``.

    The month filter reaches the Parquet scan. Only the month's own folder is
    written, so every other month's files stay as they were, and a month that
    has lost all its rows ends up empty. The table is created on first use.
    Returns the month's rows as read back.
    """
    raw = arrivals.where((F.col("i94yr") == float(year)) & (F.col("i94mon") == float(month)))
    rows = raw.select(*FACT_SOURCE_COLUMNS).distinct().select(*fact_visit_expressions()[:-1])
    folder = f"{table_path.rstrip('/')}/report_year={year}/report_month={month}"
    rows.write.mode("overwrite").parquet(folder)
    return arrivals.sparkSession.read.schema(rows.schema).parquet(folder)
