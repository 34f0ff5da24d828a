"""rentforge: a PySpark engine for rent-estimation data work.

It validates and cleans scraped rental offers, engineers features, learns
train-only preprocessing, splits without location leakage, fits and compares
regressors, attaches conformal intervals, scores imported tree ensembles,
explains estimates and monitors drift of served requests, in batch and as
Structured Streaming jobs. Everything is expressed as DataFrame operators so
that the same code runs on one machine or a large cluster.
"""

__all__ = ["presets"]
