"""reelhouse: a PySpark lakehouse for a film catalogue.

Raw tab-separated deliveries become all-string bronze tables, typed silver
tables, a gold star schema (dimensions, bridge facts and a partitioned wide
fact) and sorted serving tables.  Every step is a DataFrame function on stock
Spark; jobs only read and write tables at layer edges.
"""

__version__ = "0.1.0"
