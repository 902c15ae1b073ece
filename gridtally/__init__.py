"""Energy statistics on Spark: generation, capacity, fuel consumption and prices for any number of areas."""

__version__ = "0.1.0"
