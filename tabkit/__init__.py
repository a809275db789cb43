"""tabkit: analytics jobs on Spark DataFrames.

Phone-menu call warehousing, fleet normalisation, country rankings, rental
listing statistics and models, and review text analytics, written as plain
functions over DataFrames and Columns so Catalyst plans every step.
"""

__version__ = "0.1.0"
