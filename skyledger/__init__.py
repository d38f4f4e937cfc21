"""skyledger: a Spark-native flight-booking warehouse.

Raw booking, payment, exchange-rate, schedule, flight, check-in and status feeds are cleaned into typed
silver tables that share a flight key, merged into gold tables, and reported on, entirely with the
DataFrame API and Structured Streaming.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
