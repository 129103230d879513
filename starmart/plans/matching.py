"""Linking one place across port labels, demographics cities and temperature cities.

Names are reduced to a comparison key: upper case, accents folded,
punctuation dropped, common abbreviations spelled out and spaces collapsed.
Ports are linked to demographics cities of the same state, and both to United
States temperature series, by an equal key or, where there is none, by the
closest misspelled one. Two names a few edits apart become equal when that
many letters are left out of each, so misspellings are found by joining the
distinct names on what is left, never by comparing all pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.conversions import trim_space
from starmart.plans.fields import domestic_ports

# Accented capital letters and the plain letters they fold to, position by position.
ACCENTED = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝ"
PLAIN = "AAAAAACEEEEIIIINOOOOOOUUUUY"
# Abbreviations in place names and the words they stand for.
ABBREVIATIONS = {
    "ST": "SAINT",
    "STE": "SAINTE",
    "FT": "FORT",
    "MT": "MOUNT",
    "PT": "POINT",
    "N": "NORTH",
    "S": "SOUTH",
    "E": "EAST",
    "W": "WEST",
}


def name_key(name: Column) -> Column:
    """Comparison key of a place name."""
    folded = F.translate(F.upper(trim_space(name)), ACCENTED, PLAIN)
    words = F.regexp_replace(folded, r"[^A-Z0-9]+", " ")
    for short, long in ABBREVIATIONS.items():
        words = F.regexp_replace(words, rf"\b{short}\b", long)
    return trim_space(F.regexp_replace(words, r"\s+", " "))


def allowed_edits(key: Column) -> Column:
    """Edits that a misspelled name may differ by: none below five letters, one below ten, else two."""
    return F.when(F.length(key) < 5, 0).when(F.length(key) < 10, 1).otherwise(2)


def _one_left_out(word: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.overlay(word, F.lit(""), i, F.lit(1)))


def _shortened(key: Column) -> Column:
    """``key`` and all that is left of it without as many letters as it may be misspelled by."""
    one, two = _one_left_out(key), F.flatten(F.transform(_one_left_out(key), _one_left_out))
    whole = F.array(key)
    return F.array_distinct(
        F.when(allowed_edits(key) == 0, whole).when(allowed_edits(key) == 1, F.concat(whole, one)).otherwise(F.concat(whole, one, two))
    )


def closest_names(places: DataFrame, names: DataFrame, same: Sequence[str] = ()) -> DataFrame:
    """The name that each place goes by in another list: ``(*same, key, name, match)``.

    ``places`` holds distinct ``key`` values, ``names`` a ``key`` and a
    ``name``; both also hold the columns ``same``, which must agree. A name
    whose key equals a place's is an ``exact`` match and never counts as a
    misspelling of another place. Places without any match are left out.
    """
    on = [*same, "key"]
    exact = places.join(names, on).groupBy(*on).agg(F.min("name").alias("name")).withColumn("match", F.lit("exact"))
    open_places = places.join(names, on, "left_anti").withColumn("_short", F.explode(_shortened(F.col("key"))))
    open_names = names.join(places, on, "left_anti").withColumnRenamed("key", "_key").withColumn("_short", F.explode(_shortened(F.col("_key"))))
    edits = F.levenshtein("key", "_key")
    close = (
        open_places.join(open_names, [*same, "_short"])
        .where(edits <= F.least(allowed_edits(F.col("key")), allowed_edits(F.col("_key"))))
        .groupBy(*on)
        .agg(F.min_by("name", F.struct(edits, "name")).alias("name"))
        .withColumn("match", F.lit("misspelled"))
    )
    return exact.unionByName(close)


def match_city_names(city_code: DataFrame, demographics: DataFrame, temperatures: DataFrame) -> DataFrame:
    """One row per domestic port and per demographics city without one, with its names in the other sources.

    ``demographics_match`` and ``temperature_match`` say how a name was found
    (``exact`` or ``misspelled``). Temperature series name no state:
    ``temperature_shared`` is true where several places go by the same one.
    """
    ports = domestic_ports(city_code).select(
        "port_code", F.col("city").alias("port_city"), "state_code", name_key(F.col("city")).alias("key")
    )
    cities = (
        demographics.select(F.col("StateCode").alias("state_code"), trim_space(F.col("City")).alias("name"))
        .withColumn("key", name_key(F.col("name")))
        .where(F.col("key") != "")
        .groupBy("state_code", "key")
        .agg(F.min("name").alias("name"))
    )
    series = (
        temperatures.where(F.upper(trim_space(F.col("Country"))) == "UNITED STATES")
        .select(F.col("City").alias("name"), name_key(F.col("City")).alias("key"))
        .where(F.col("key") != "")
        .groupBy("key")
        .agg(F.min("name").alias("name"))
    )
    linked = closest_names(ports.select("state_code", "key").distinct(), cities, ["state_code"]).withColumnsRenamed(
        {"name": "demographics_city", "match": "demographics_match"}
    )
    without_port = cities.withColumnRenamed("name", "demographics_city").join(linked, ["state_code", "demographics_city"], "left_anti")
    places = (
        ports.join(linked, ["state_code", "key"], "left")
        .unionByName(without_port, allowMissingColumns=True)
        # A port is looked up by its city's spelling where that is known.
        .withColumn("_spelled", F.coalesce(name_key(F.col("demographics_city")), "key"))
    )
    found = closest_names(places.select(F.col("_spelled").alias("key")).distinct(), series).select(
        F.col("key").alias("_spelled"), F.col("name").alias("temperature_city"), F.col("match").alias("temperature_match")
    )
    sharing = (
        places.join(found, "_spelled")
        .groupBy("temperature_city")
        .agg((F.count_distinct(F.struct("state_code", "_spelled")) > 1).alias("temperature_shared"))
    )
    return places.join(found.join(sharing, "temperature_city"), "_spelled", "left").select(
        "port_code",
        "port_city",
        "state_code",
        F.col("key").alias("name_key"),
        "demographics_city",
        "demographics_match",
        "temperature_city",
        "temperature_match",
        "temperature_shared",
    )
