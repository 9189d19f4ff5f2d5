"""Subscriber sampling, sample quality control, provider delivery and income modelling on Spark."""

__version__ = "0.1.0"
