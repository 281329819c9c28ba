"""Star-schema builders, reports and load pipelines. Every job takes ``(spark, data_dir)``,
reads the raw tables it needs from ``data_dir`` and returns a DataFrame."""
