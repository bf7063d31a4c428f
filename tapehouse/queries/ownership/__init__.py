"""Queries for the ownership graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tapehouse.sources.inputs import Inputs
