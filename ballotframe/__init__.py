"""Landing, cleaning and analysing candidate-level election results with PySpark."""
