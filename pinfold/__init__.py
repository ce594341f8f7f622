"""Turn dated export archives of saved map places into clean, queryable tables with Spark."""

__version__ = "0.1.0"
