"""Spark jobs for monthly referral-to-treatment (RTT) waiting-list snapshots.

The package loads wide monthly extract lines into a month-partitioned star
schema, computes breach rates, rankings and trends, runs data-quality checks and
trains a provider risk classifier. Everything is expressed with DataFrame
operations so that Catalyst plans the scans, joins and shuffles.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
