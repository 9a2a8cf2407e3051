"""Predefined pipelines (plans) that run on an archive of raw feeds.

Every public function takes ``(spark, archive_dir)``, wires sources, operators and tables together
and returns the result. Plans that write data use a new directory under ``spark.checkpoint.dir``.
"""
