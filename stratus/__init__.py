"""stratus: hourly weather and sensor observations as Spark DataFrame jobs.

The package turns raw wide per-city archive files and an at-least-once live
feed into typed long tables, binds readings to stations, places stations in a
country and time zone with distributed spatial joins, and answers climate
questions (clear-sky springs, country-month statistics, seasonal temperature
gaps and more) with Spark's own expressions, joins, windows and state.

Layout:
    sources    reading tables, parsing the wide archive text, the live feed
    functions  column expressions (number parsing, repairs, geodesy, time)
    operators  DataFrame -> DataFrame building blocks
    plans      end-to-end jobs, one function per question
    streaming  Structured Streaming jobs for the archive and the feed
    sinks      writers for JSON documents and partitioned stores
"""

__version__ = "0.1.0"
