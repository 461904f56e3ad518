"""Ready jobs over the stored tables of one folder, each a function of ``(spark, base_dir)``."""
