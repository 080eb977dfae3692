"""rentscope: rent warehouse, policy evaluation and experiment analysis on Spark.

The library turns landed statistical feed responses into a star schema and an
analytical mart, estimates difference-in-differences policy effects, and runs
A/B test analyses (sample sizes, chi-square and t-tests, effect sizes and
intervals) as DataFrame operators that handle many segments in one Spark job.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
