"""The jobs and reports. Each public query takes ``(spark, data_dir)``."""
