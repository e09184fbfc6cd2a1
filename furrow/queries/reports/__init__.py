"""Dashboard data and run reports covering loaded data, removed data and findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.json_text import flatten_nested_value
from furrow.plans.dataset import FarmData, Tables
from furrow.sources.exports import OutputFolder
