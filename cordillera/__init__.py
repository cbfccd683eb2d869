"""cordillera: a Spark-native warehouse for public economic, labour, company and school statistics.

Raw agency files, export dumps and landed JSON records are cleaned into typed silver tables,
merged into a current envelope, expanded into dimensions and facts, audited, and served as
dashboard-ready gold tables. Every job is a lazy DataFrame plan; nothing runs on the driver.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
