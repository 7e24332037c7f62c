"""Support-desk analytics on Spark: tickets, taxonomy, agent scores and a knowledge base."""

__version__ = "0.2.0"
