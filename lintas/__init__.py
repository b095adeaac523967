"""lintas: parcel-logistics analytics on Apache Spark.

Prices bookings, assigns couriers, keeps hub, manifest and courier state
current from change logs, folds order, shipping and tracking events into a
star-schema warehouse, learns delivery-time estimates, prepares customer
notifications and reports on all of it.  Every job is a DataFrame transform,
so the same code serves batch tables and Structured Streaming micro-batches.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
