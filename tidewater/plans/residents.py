"""Enriching residents with their city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.joins import lookup_join
from tidewater.plans.tables import load


def residents_with_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residents with their city's country and population: a null-safe lookup
    on the exact city text (a null city meets the null-city row; a name listed
    in two countries gives two rows). The city table is broadcast once its
    size is checked, so a city holding many residents causes no skew."""
    residents = load(spark, tables_dir, "residents")
    cities = load(spark, tables_dir, "cities")
    joined = lookup_join(residents, cities, "city")
    return joined.select("resident_id", "first_name", "city", "country", "population")


# Reference SQL (DuckDB, tables as views under their names) stating what the job returns.
RESIDENTS_WITH_CITIES_REFERENCE_SQL = """
SELECT r.resident_id, r.first_name, r.city, c.country, c.population
FROM residents r JOIN cities c ON r.city IS NOT DISTINCT FROM c.city
"""
