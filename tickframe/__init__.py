"""tickframe: exchange market-data jobs on Apache Spark.

Turns landed futures trade archives into front-month OHLC bars, parses HTML,
JSON and tab-separated exchange reports into typed daily tables, loads those
tables into date-keyed stores without ever rewriting a stored date, and answers
date-range queries over the stores. Every job is a composition of DataFrame
transformations, so one plan covers any number of days and products.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
