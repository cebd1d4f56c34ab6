"""sparktally: Spark-native analytics over article dumps, post feeds, key sets and wide surveys.

Every operator is a plain function from DataFrames (and parameters) to a lazy DataFrame, built
from Spark's own column expressions so Catalyst can prune, push down and pipeline the whole job.
"""

__version__ = "0.1.0"
