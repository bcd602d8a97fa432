"""Population health and lifestyle analytics on Spark.

Validate and repair profile submissions, compute body metrics, answer cohort
questions, train and apply an obesity-level classifier, forecast weight under
lifestyle scenarios, plan meals from a recipe catalogue and follow stress and
habit programs, over whole tables or streams.
"""

__version__ = "0.1.0"
