"""Column expressions composed of Spark built-ins. None of them runs Python on the executors."""
