"""Distributed regressors and ensembles, implemented as ``pyspark.ml`` stages."""
