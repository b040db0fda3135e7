"""siteatlas: business-site and neighborhood analytics on Spark.

The library cleans business registries with differing schemas, stacks them into
one site table (the "universe"), fills in missing coordinates from stored
geocoding answers, places sites and census tracts in neighborhoods with
distributed spatial joins, rolls census estimates up to those neighborhoods and
exports the sites of areas that meet a population-share threshold.

Every step is a plain ``DataFrame -> DataFrame`` or ``Column -> Column``
function built on Spark's own expressions, so Catalyst can push filters and
column pruning into the scans and plan the shuffles.

Subpackages:

``functions``  column expressions (text cleanup, codes, points, polygons)
``operators``  table operators (spatial joins, geocoding, dedupe, numbering)
``sources``    readers and writers (CSV, GeoJSON, census tables, stage store)
``plans``      the stages of the site-selection job, composed from operators
``streaming``  the license feed as a Structured Streaming job
``jobs``       one ``(spark, data_dir)`` entry point per report
"""

__version__ = "0.1.0"
