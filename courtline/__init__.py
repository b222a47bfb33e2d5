"""courtline: a Spark-native pipeline and analytics library for basketball play-by-play feeds.

The library flattens the landed schedule, play-by-play, player and team feeds, loads them into a star
schema, checks the loaded tables, and answers player, team and game analytics, all as Spark DataFrame
plans.  Jobs that take a folder of landing tables live in :mod:`courtline.plans`; the DataFrame-level
building blocks they compose live in :mod:`courtline.operators`.
"""

__version__ = "0.1.0"
