"""Catalog table writers. Each can be rerun after an interruption."""
