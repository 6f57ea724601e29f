"""tallyframe: batch and streaming analytics for web access logs, delimited tables and text on Spark.

Every operator is a function from DataFrames to DataFrames built from Spark's own
expressions, so Catalyst plans, prunes and pushes down the whole job. Jobs in
``tallyframe.plans`` read a folder of line tables and compose the operators.
"""

__version__ = "0.1.0"
