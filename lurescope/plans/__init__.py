"""Jobs and reports: each takes a Spark session and the folder of input tables."""
