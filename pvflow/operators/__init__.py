"""DataFrame -> DataFrame transforms built from Spark SQL built-ins."""
