"""meterline: clean, publish and analyse vehicle trip records with Spark.

The package is organised the way the work flows:

- ``feeds``       declarative recipe per trip feed (yellow, green, fhv, fhvhv)
- ``functions``   column expressions (durations, speeds, calendar parts, paths)
- ``sources``     readers for trip files, trip tables, listing pages and objects
- ``operators``   DataFrame -> DataFrame building blocks (cleaning, reports, ...)
- ``sinks``       table and CSV writers that replace by source file
- ``plans``       whole jobs composed from the above, each taking (spark, root)
- ``streaming``   Structured Streaming versions of the jobs
"""
