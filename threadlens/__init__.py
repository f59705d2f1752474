"""threadlens: forum-discussion analytics on Spark.

The library turns forum dumps and broker message logs into clean post, comment
and reply-edge tables, flags text against an ordered keyword list, and builds
influence, community, sentiment and activity reports on top of them. Every
function takes and returns Spark DataFrames, so the same transforms serve batch
jobs and Structured Streaming queries.
"""

__version__ = "0.1.0"
