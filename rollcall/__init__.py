"""rollcall: enrollment panel toolkit on Spark.

Turns a dirty, double-loaded enrollment fact (one row per student, school and
school year) into a clean fact with an audit trail, data-quality reports,
annual panels with lag and feeder features, cohort-survival baselines and a
gradient-boosted forecast.  Every operator is a plain function over Spark
DataFrames, so plans stay lazy and Catalyst decides the physical strategy.
"""

__version__ = "0.1.0"
