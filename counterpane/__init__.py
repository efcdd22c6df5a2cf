"""Panel counterfactual analytics on Spark DataFrames.

The package turns raw news-document and coded-event feeds into daily
covariates, separates overlapping group aggregates into exclusive daily
series, builds a balanced panel that tells true zeros from missing data,
computes time-series diagnostics and features, fits linear and neighbour
forecasters, and reports the gap between a counterfactual and the
observed outcome with block-bootstrap bands.

Every operator is a function from DataFrames to a DataFrame; the study's
dates, group names, keyword lists and constants are parameters held in
:mod:`counterpane.settings`.
"""

__version__ = "0.1.0"
