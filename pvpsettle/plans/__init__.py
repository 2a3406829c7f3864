"""End-to-end batch jobs. Each job takes ``(spark, folder)``, where ``folder``
holds the feeds as ``{name}.parquet``, and returns a DataFrame. Jobs that
publish tables write them under the session's checkpoint folder."""
