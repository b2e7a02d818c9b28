"""Feature preparation, model fitting, evaluation and tuning on ``pyspark.ml``."""
