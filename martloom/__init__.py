"""Spark jobs that load an airline and company warehouse and build its reports and marts."""

__version__ = "0.1.0"
