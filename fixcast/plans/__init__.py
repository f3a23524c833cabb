"""Named queries. Each takes a SparkSession and a directory of bug tracker tables and returns a DataFrame."""
