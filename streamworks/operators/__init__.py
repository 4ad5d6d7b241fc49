"""Pure DataFrame transformations, grouped by domain.

Operators take and return DataFrames, start no Spark job and never collect;
thresholds, clocks and names are parameters with the domain's defaults.
"""
