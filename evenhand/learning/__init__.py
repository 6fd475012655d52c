"""Models that explain, recalibrate or benchmark an audited score.

Rows are aggregated into weighted covariate patterns before fitting. Only coefficients and
fixed-size tables are collected to the driver.
"""
