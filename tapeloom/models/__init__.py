"""Models trained with Spark MLlib on the daily history."""
