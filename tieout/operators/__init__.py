"""DataFrame transformations. They use the caller's SparkSession and read no hard-coded paths."""
