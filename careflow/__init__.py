"""careflow: cohort and care-continuity analytics on Spark.

The package computes a seven-day follow-up measure for behavioural-health
emergency visits from a clinical star schema and outside-practice feed files,
and the reports, data-quality checks and streaming jobs around it.
"""

from careflow.config import MeasureConfig

__all__ = ["MeasureConfig"]
