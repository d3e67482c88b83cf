"""churnwell: subscriber-attrition analytics on Spark.

Reads landed monthly subscriber extracts, types them with explicit coercion
rules, profiles their quality, loads an insert-only staging area and a star
schema with surrogate keys, and trains, cross-validates, selects and applies
churn classifiers -- in batch and on streams.  Every job is a DataFrame plan,
so the same code runs on a laptop sample and on a cluster.
"""

__version__ = "0.1.0"
