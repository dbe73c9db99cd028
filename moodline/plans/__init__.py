"""End-to-end queries and jobs.

Every public function takes ``(spark, data_dir, **parameters)``, reads the
tables it needs below ``data_dir`` and returns a DataFrame.  Jobs that write
(keyed cells, index files, topic folders, models, stream checkpoints) take an
output folder parameter; left out, a fresh folder below the session's
``spark.checkpoint.dir`` is used, and the returned DataFrame reads back what
was written.
"""
