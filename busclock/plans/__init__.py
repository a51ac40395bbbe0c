"""The jobs a user runs. Each ``*_job(spark, data_dir)`` reads the raw feeds from a folder."""
