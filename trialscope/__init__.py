"""trialscope: Spark jobs for cleaning and analysing study-registry exports.

The package turns raw registry exports (tab-layout current exports, pipe-layout
older exports, a quoted company CSV, zipped uploads and a feed of record
updates) into typed Spark DataFrames and answers questions about them with the
DataFrame API.  Every function returns a lazy DataFrame; nothing is collected
to the driver except small, bounded lookups whose size is checked first.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
