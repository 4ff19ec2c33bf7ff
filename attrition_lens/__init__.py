"""Workforce attrition analytics on Spark DataFrames.

The package loads and cleans employee records, slices them into dashboard
cohorts and computes the dashboard's figures as tables: headline KPIs,
attrition class counts and shares, department crosstabs, equal-width
histograms, box-plot summaries, scatter point counts and correlation
matrices.  It also trains and evaluates a decision tree that predicts
attrition, ingests delivered CSV export files, and keeps live figures
current with Structured Streaming.

Every operator takes and returns a ``DataFrame``; nothing collects detail
rows to the driver.
"""

__all__ = ["schema"]
