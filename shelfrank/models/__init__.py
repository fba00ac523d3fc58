"""Spark MLlib models that estimate how strongly each signal drives purchases."""
