"""Spark ML models over headlines and price histories."""
