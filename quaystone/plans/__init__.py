"""The jobs: DataFrame transforms and their (spark, data_dir) entry points."""
