"""kerbside: spatiotemporal ticket and incident analytics on Apache Spark.

The package turns raw parking-ticket and traffic-incident exports into a
typed ticket table, a (grid cell, date, 4-hour bin) feature grid with lag
and incident features, dashboard reports, station forecasts, model
training runs and leaderboards.  Every job is a Spark DataFrame plan.
"""

__all__ = ["config"]
