"""Native Spark column expressions, all independent of the session time zone."""
