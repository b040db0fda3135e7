"""Table operators built from Spark expressions, joins, aggregates and windows."""
