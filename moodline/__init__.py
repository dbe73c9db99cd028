"""moodline: sentiment analytics for social posts on Apache Spark.

Posts land as files, raw messages land from topics; both are read as Spark
DataFrames (batch or Structured Streaming), split into words, hashtags,
sentences and tokens, scored with a word-weight table or a Spark ML model,
and written to replay-safe keyed-cell tables and bulk search-index files.

Sub-packages:

* ``sources``   - declared table schemas, batch and streaming readers
* ``functions`` - Column -> Column building blocks (words, sentences, labels, keys, JSON)
* ``operators`` - DataFrame -> DataFrame operators (scoring, cells, graphs, sketches)
* ``sinks``     - keyed-cell table, bulk index files, topic folders
* ``streaming`` - micro-batch runners built on ``foreachBatch``
* ``plans``     - the end-to-end queries and jobs, one function per query
"""

__version__ = "0.1.0"
