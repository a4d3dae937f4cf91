"""Real-time e-commerce analytics on Spark.

App logs and the order database's change feed become daily active devices,
order value by day and hour, today-against-yesterday reports, coupon-abuse
alerts and sale breakdowns. Every job is a composition of DataFrame operators,
shared by batch and Structured Streaming runs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
