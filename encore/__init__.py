"""encore: product analytics on music listening events, built on Spark.

The package loads listening events and their track, calendar, platform and
listener dimensions, stages and enriches them, gates them with data-quality
checks and answers product questions (skip and like rates, new-release share,
seasonality, breakouts, active users, retention, revenue per thousand users,
driver analysis) as DataFrame operations that scale with the cluster.

Layout:
    functions  - shared Column builders (exact rates, shares, completion).
    operators  - frame-to-frame logic: staging, analyses, measures, checks.
    sources    - readers and writers: raw CSV drops, exports, the warehouse.
    plans      - runnable jobs of (spark, folder) that read the tables and
                 call the operators, with answer SQL beside them.
    streaming  - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
