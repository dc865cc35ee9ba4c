"""Named reporting jobs of ``(spark, base_dir)`` over the raw tables in ``base_dir``."""
