"""dwell: clickstream session analytics on Spark DataFrames.

Splits shop events into inactivity sessions and product runs, reports session
length and user engagement per category, ranks products by the time users
spend on them, and validates, loads and streams the event data those reports
read. Every operator is a lazy DataFrame function built from Spark's own
expressions, so the same code runs on a laptop and on a cluster.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
