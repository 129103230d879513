"""The nine tables of the star schema: one specification and one builder each.

A :class:`TableSpec` states a table's columns and types, its key, its
mandatory columns and its partition column. The builders, the catalog DDL and
the pre-load checks are all driven by these specifications, so they cannot
drift apart.

Deduplication happens where each table needs it: the fact and temperature
tables deduplicate raw values before converting them, the other dimensions
convert first and then deduplicate (so ``'33.8'`` and ``'33.80'`` merge).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from starmart.functions.conversions import (
    number_to_int,
    number_to_long,
    sas_days_to_date,
    text_to_date,
    text_to_float,
    text_to_int,
    trim_space,
)
from starmart.operators.keys import distinct_with_dense_id, with_dense_id
from starmart.operators.lines import label_entries, latest_label_per_code, lines_from_bodies


def _schema(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: StructType
    key: tuple[str, ...]
    mandatory: tuple[str, ...]
    key_blocks_load: bool = True
    partition_by: str | None = None
    id_col: str | None = None
    columns: tuple[str, ...] = field(init=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "columns", tuple(f.name for f in self.schema.fields))


FACT_IMMIGRATION = TableSpec(
    "fact_immigration",
    _schema(
        ("cic_id", LongType()), ("year", IntegerType()), ("month", IntegerType()),
        ("city_code", StringType()), ("state_code", StringType()),
        ("arrival_date", DateType()), ("departure_date", DateType()),
        ("mode", IntegerType()), ("visa", IntegerType()),
        ("immigration_id", LongType()), ("country", StringType()),
    ),
    key=("immigration_id",),
    mandatory=("cic_id", "immigration_id"),
    partition_by="state_code",
    id_col="immigration_id",
)
DIM_IMMIGRATION_PERSONAL = TableSpec(
    "dim_immigration_personal",
    _schema(
        ("cic_id", LongType()), ("citizen_country", IntegerType()), ("residence_country", IntegerType()),
        ("birth_year", IntegerType()), ("gender", StringType()), ("ins_num", StringType()),
        ("personal_id", LongType()),
    ),
    key=("personal_id",),
    mandatory=("cic_id", "personal_id"),
    id_col="personal_id",
)
DIM_IMMIGRATION_AIRLINE = TableSpec(
    "dim_immigration_airline",
    _schema(
        ("cic_id", LongType()), ("airline", StringType()), ("admnum", DoubleType()),
        ("flight_number", StringType()), ("visa_type", StringType()), ("airline_id", LongType()),
    ),
    key=("airline_id",),
    mandatory=("cic_id", "airline_id"),
    id_col="airline_id",
)
DIM_CITY_POPULATION = TableSpec(
    "dim_city_population",
    _schema(
        ("city", StringType()), ("state", StringType()), ("male_population", IntegerType()),
        ("female_population", IntegerType()), ("num_veterans", IntegerType()), ("foreign_born", IntegerType()),
        ("race", StringType()), ("population_id", LongType()),
    ),
    key=("population_id",),
    mandatory=("population_id",),
    id_col="population_id",
)
DIM_CITY_STATS = TableSpec(
    "dim_city_stats",
    _schema(
        ("city", StringType()), ("state", StringType()), ("median_age", FloatType()),
        ("avg_household_size", FloatType()), ("stat_id", LongType()),
    ),
    key=("stat_id",),
    mandatory=("stat_id",),
    id_col="stat_id",
)
DIM_IMMIGRATION_TEMPERATURE = TableSpec(
    "dim_immigration_temperature",
    _schema(
        ("dt", DateType()), ("avg_temperature", FloatType()), ("avg_temperature_uncertainty", FloatType()),
        ("city", StringType()), ("country", StringType()), ("year", IntegerType()), ("month", IntegerType()),
    ),
    # Many cities share a month, so (dt, city) is reported when repeated but never blocks a load.
    key=("dt", "city"),
    mandatory=("dt",),
    key_blocks_load=False,
)
COUNTRY_CODE = TableSpec(
    "country_code", _schema(("code", StringType()), ("country", StringType())), key=("code",), mandatory=("code",)
)
CITY_CODE = TableSpec(
    "city_code", _schema(("code", StringType()), ("city", StringType())), key=("code",), mandatory=("code",)
)
STATE_CODE = TableSpec(
    "state_code", _schema(("code", StringType()), ("state", StringType())), key=("code",), mandatory=("code",)
)

STAR_TABLES: tuple[TableSpec, ...] = (
    FACT_IMMIGRATION,
    DIM_IMMIGRATION_PERSONAL,
    DIM_IMMIGRATION_AIRLINE,
    DIM_CITY_POPULATION,
    DIM_CITY_STATS,
    DIM_IMMIGRATION_TEMPERATURE,
    COUNTRY_CODE,
    CITY_CODE,
    STATE_CODE,
)
SPECS = {spec.name: spec for spec in STAR_TABLES}

# Raw arrival columns that identify one visit record in the fact table.
FACT_SOURCE_COLUMNS = ("cicid", "i94yr", "i94mon", "i94port", "i94addr", "arrdate", "depdate", "i94mode", "i94visa")
# Value blocks of the format files and the code tables built from them.
COUNTRY_BLOCK = "i94cntyl"
PORT_BLOCK = "$i94prtl"
MODE_BLOCK = "i94model"
STATE_BLOCK = "i94addrl"


def _order_columns(spec: TableSpec) -> list[str]:
    return [c for c in spec.columns if c != spec.id_col]


def visit_values() -> dict[str, Column]:
    """What the fact row of a raw arrival row takes from it, by column."""
    return {
        "cic_id": number_to_long("cicid"),
        "year": number_to_int("i94yr"),
        "month": number_to_int("i94mon"),
        "city_code": F.col("i94port"),
        "state_code": F.col("i94addr"),
        "arrival_date": sas_days_to_date("arrdate"),
        "departure_date": sas_days_to_date("depdate"),
        "mode": number_to_int("i94mode"),
        "visa": number_to_int("i94visa"),
    }


def visited_country() -> Column:
    return F.lit("United States").alias("country")


def fact_visit_expressions() -> list[Column]:
    """Converted visit columns (no id) of the fact row of a raw arrival row."""
    return [*[value.alias(name) for name, value in visit_values().items()], visited_country()]


def fact_immigration(arrivals: DataFrame) -> DataFrame:
    """One row per distinct raw visit record, converted, with a dense ``immigration_id``.

    Distinctness is taken on the raw values: raw rows that convert to equal
    rows (cicid 1.1 and 1.2) stay separate.
    """
    spec = FACT_IMMIGRATION
    visits = distinct_with_dense_id(arrivals.select(*FACT_SOURCE_COLUMNS), spec.id_col, visit_values(), apart=FACT_SOURCE_COLUMNS)
    return visits.select("*", visited_country()).select(*spec.columns)


def personal_rows(arrivals: DataFrame) -> DataFrame:
    """Converted traveller attributes of every raw arrival row."""
    return arrivals.select(
        number_to_long("cicid").alias("cic_id"),
        number_to_int("i94cit").alias("citizen_country"),
        number_to_int("i94res").alias("residence_country"),
        number_to_int("biryear").alias("birth_year"),
        F.col("gender"),
        F.col("insnum").alias("ins_num"),
    )


def dim_immigration_personal(arrivals: DataFrame) -> DataFrame:
    """Distinct converted traveller attributes per arrival record, with ``personal_id``."""
    spec = DIM_IMMIGRATION_PERSONAL
    return distinct_with_dense_id(personal_rows(arrivals), spec.id_col, {c: F.col(c) for c in _order_columns(spec)}).select(*spec.columns)


def airline_rows(arrivals: DataFrame) -> DataFrame:
    """Converted carrier, admission number, flight and class of every raw arrival row.

    ``admnum`` stays an exact double: 11-digit admission numbers do not survive
    narrowing to a 32-bit float.
    """
    return arrivals.select(
        number_to_long("cicid").alias("cic_id"),
        F.col("airline"),
        F.col("admnum").cast("double"),
        F.col("fltno").alias("flight_number"),
        F.col("visatype").alias("visa_type"),
    )


def dim_immigration_airline(arrivals: DataFrame) -> DataFrame:
    """Distinct carrier, admission number, flight and class per arrival record, with ``airline_id``."""
    spec = DIM_IMMIGRATION_AIRLINE
    return distinct_with_dense_id(airline_rows(arrivals), spec.id_col, {c: F.col(c) for c in _order_columns(spec)}).select(*spec.columns)


def dim_city_population(demographics: DataFrame) -> DataFrame:
    """Parsed counts per city, state and race, with ``population_id``.

    City-level counts repeat on each race row; summing them over races overcounts.
    """
    rows = demographics.select(
        F.col("City").alias("city"),
        F.col("State").alias("state"),
        text_to_int("MalePopulation").alias("male_population"),
        text_to_int("FemalePopulation").alias("female_population"),
        text_to_int("NumberOfVeterans").alias("num_veterans"),
        text_to_int("ForeignBorn").alias("foreign_born"),
        F.col("Race").alias("race"),
    )
    spec = DIM_CITY_POPULATION
    return with_dense_id(rows, spec.id_col, _order_columns(spec), deduplicate=True).select(*spec.columns)


def dim_city_stats(demographics: DataFrame) -> DataFrame:
    """Median age and household size per city, merging the per-race repeats, with ``stat_id``."""
    rows = demographics.select(
        F.col("City").alias("city"),
        F.col("State").alias("state"),
        text_to_float("MedianAge").alias("median_age"),
        text_to_float("AverageHouseholdSize").alias("avg_household_size"),
    )
    spec = DIM_CITY_STATS
    return with_dense_id(rows, spec.id_col, _order_columns(spec), deduplicate=True).select(*spec.columns)


def dim_immigration_temperature(temperatures: DataFrame, country: str = "United States") -> DataFrame:
    """Monthly readings of one country's cities, deduplicated on the raw text.

    The country filter is an exact comparison, so it reaches the scan as a
    pushed filter; deduplication on raw text keeps '12.34' and '12.340' apart.
    """
    raw = temperatures.where(F.col("Country") == F.lit(country)).select(
        "dt", "AverageTemperature", "AverageTemperatureUncertainty", "City", "Country"
    )
    dt = text_to_date("dt")
    return (
        raw.distinct()
        .select(
            dt.alias("dt"),
            text_to_float("AverageTemperature").alias("avg_temperature"),
            text_to_float("AverageTemperatureUncertainty").alias("avg_temperature_uncertainty"),
            F.col("City").alias("city"),
            F.col("Country").alias("country"),
        )
        .select("*", F.year("dt").alias("year"), F.month("dt").alias("month"))
    )


def parse_label_entries(label_files: DataFrame) -> DataFrame:
    """Every code entry of every value block of every format file, before any later-wins choice."""
    return label_entries(lines_from_bodies(label_files))


def code_table(entries: DataFrame, block: str, label_name: str) -> DataFrame:
    """Code -> label for one block; the last occurrence by (file_name, line_no) wins."""
    return latest_label_per_code(entries, block, label_name)


def country_code(label_files: DataFrame) -> DataFrame:
    return code_table(parse_label_entries(label_files), COUNTRY_BLOCK, "country")


def city_code(label_files: DataFrame) -> DataFrame:
    return code_table(parse_label_entries(label_files), PORT_BLOCK, "city")


def state_code(label_files: DataFrame) -> DataFrame:
    return code_table(parse_label_entries(label_files), STATE_BLOCK, "state")


def mode_code_table(label_files: DataFrame) -> DataFrame:
    return code_table(parse_label_entries(label_files), MODE_BLOCK, "mode")


def port_dimension(city_code: DataFrame) -> DataFrame:
    """Ports with their label split at the last comma: ``place`` and ``state_code`` for domestic ports.

    Labels without a comma name places abroad; they keep the whole label as
    ``place`` and no state.
    """
    label = F.col("city")
    domestic = label.contains(",")
    place = F.when(domestic, trim_space(F.regexp_extract(label, r"^(.*),[^,]*$", 1))).otherwise(label)
    state = F.when(domestic, trim_space(F.regexp_extract(label, r",([^,]*)$", 1)))
    return city_code.select(
        F.col("code").alias("port_code"),
        label.alias("label"),
        place.alias("place"),
        state.alias("state_code"),
        domestic.alias("is_domestic"),
    )
