"""The scaler and the regressors, as ``pyspark.ml`` stages that compose in a ``Pipeline``."""
