"""Jobs and reports. Each exposes a function that takes ``(spark, source)`` and returns its result as a DataFrame."""
