"""basketnet: turn transaction lines into item networks with Spark DataFrames.

The library reads transaction lines (such as herbal prescriptions), builds
baskets, mines frequent itemsets and one-to-one association rules, links the
items into a network, finds modularity communities, enriches the nodes with
attributes, names and literature evidence, and exports rule, edge and node
tables plus nested network JSON documents.

Every operator is a function from DataFrames to DataFrames.  Grouping keys such
as a diagnosis cohort or a threshold point are ordinary columns passed as
``by=[...]``, so many runs share one Spark plan.
"""

__version__ = "0.1.0"
