"""Named jobs.  Each public job takes ``(spark, source_dir)``, where
``source_dir`` holds the raw tables as ``<table>.parquet``, and returns a
DataFrame.  Jobs that write files put them in a fresh folder under the
session's shared checkpoint folder (see ``tierlake.session.workspace``)."""
