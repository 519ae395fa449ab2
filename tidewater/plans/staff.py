"""Departments and their staff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.functions.records import nest
from tidewater.plans.tables import load


def nest_departments_with_staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per department holding the sorted array of all its listings.

    An employee listed in several departments appears under each; repeated
    listings are kept. A department's whole array is one output row.
    """
    staff = load(spark, tables_dir, "staff")
    return nest(
        staff,
        parent={"id": "dept_id", "name": "dept_name"},
        children={"first_name": "first_name", "last_name": "last_name", "email": "email", "salary": "salary"},
        parent_name="department",
        children_name="employees",
    )
