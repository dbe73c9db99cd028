"""Indexing through a client that refuses documents at times, with retries by timer.

Documents are spread over buckets by their id.  A bucket's state holds the
refused documents with their attempts and last errors, and a timer sends those again
later, in bulk, while new documents go on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from moodline.functions.keys import identity_key
from moodline.operators import messages as O
from moodline.plans.jobs import INDEX_NAME, message_documents
from moodline.session import fresh_dir, join_path
from moodline.sinks import keyed_table, search_index
from moodline.sources import read_table
from moodline.streaming.jobs import _topics
from moodline.streaming.runner import DEFAULT_TRIGGER, finish, start_foreach_batch

DOCUMENT = "doc_id string, index_name string, body string, topic string, partition_id int, offset_id long"
OUTCOME = "doc_id string, result string, attempts int, error string"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class SendWithRetries(StatefulProcessor):
    """Sends a bucket's documents; gives each up after ``most_attempts`` refusals."""

    def __init__(self, make_transport: Callable[[], search_index.Transport], most_attempts: int, wait_ms: int, remember_ms: int) -> None:
        self.make_transport, self.most_attempts, self.wait_ms, self.remember_ms = make_transport, most_attempts, wait_ms, remember_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.transport = self.make_transport()
        self.open = handle.getMapState("open", "doc_id string", f"{DOCUMENT.removeprefix('doc_id string, ')}, attempts int")
        self.done = handle.getMapState("done", "doc_id string", "attempts int", self.remember_ms)

    def _send(self, docs: pd.DataFrame) -> pd.DataFrame:
        """Send documents with their number of this attempt; keep the refused ones open, and return the others' outcomes."""
        try:
            errors = list(self.transport(docs))
        except Exception as error:  # the client failed for all of them
            errors = [f"{type(error).__name__}: {error}"] * len(docs)
        ended = []
        for doc, error in zip(docs.itertuples(index=False), errors, strict=True):
            if error is not None and doc.attempts < self.most_attempts:
                self.open.updateValue((doc.doc_id,), tuple(doc[1:]))
                continue
            if self.open.exists() and self.open.containsKey((doc.doc_id,)):
                self.open.removeKey((doc.doc_id,))
            self.done.updateValue((doc.doc_id,), (int(doc.attempts),))
            ended.append((doc.doc_id, "created" if error is None else "failed", int(doc.attempts), error))
        return pd.DataFrame(ended, columns=["doc_id", "result", "attempts", "error"])

    def _wake_later(self, now: int) -> None:
        if self.open.exists():
            self.handle.registerTimer(now + self.wait_ms)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        for docs in rows:
            docs = docs.drop(columns="bucket").drop_duplicates("doc_id")
            seen = [self.done.containsKey((d,)) or self.open.containsKey((d,)) for d in docs["doc_id"]]
            new = docs[[not s for s in seen]]
            if len(new):
                yield self._send(new.assign(attempts=1))
        self._wake_later(timerValues.getCurrentProcessingTimeInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        waiting = [(k[0], *v) for k, v in self.open.iterator()]
        if waiting:
            docs = pd.DataFrame(waiting, columns=["doc_id", "index_name", "body", "topic", "partition_id", "offset_id", "attempts"])
            yield self._send(docs.assign(attempts=docs["attempts"] + 1))
        self._wake_later(timerValues.getCurrentProcessingTimeInMs())

    def close(self) -> None:
        pass


def index_retry_stream(
    spark: SparkSession,
    data_dir: str,
    make_transport: Callable[[], search_index.Transport] = search_index.accept_documents,
    most_attempts: int = 4,
    wait_seconds: float = 1.0,
    remember_days: int = 30,
    buckets: int | None = None,
    topics=O.POST_TOPICS,
    index_name: str = INDEX_NAME,
    out_dir: str | None = None,
    trigger: str = DEFAULT_TRIGGER,
    source_dir: str | None = None,
    source_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    until_idle: bool = True,
) -> DataFrame:
    """Index every scored message, sending refused documents again until accepted or refused ``most_attempts`` times.

    One stream writes the documents to a table, a second one sends them.  The
    transport gets a chunk with doc_id, index_name, body, the message's identity
    and ``attempts`` (this one included), and returns an error or None for each.
    A refused document waits at least ``wait_seconds`` and holds up no other.
    ``buckets`` (by default the cluster's cores) is fixed by a checkpoint's first run.
    Open attempts are part of the checkpoint, and a document sent again within
    ``remember_days`` counts as the same.  Output: doc_id, result ('created' or
    'failed') and attempts; :func:`read_outcomes` also has the last errors.
    """
    base = out_dir or fresh_dir(spark, "index_retry")
    documents, outcomes = join_path(base, "documents"), join_path(base, "outcomes")
    word_weights = read_table(spark, data_dir, "word_weights").cache()

    def write_documents(batch: DataFrame, batch_id: int) -> None:
        parsed = O.for_outputs(O.parse_messages(O.distinct_messages(O.select_topics(batch, topics)))).persist()
        try:
            ids = O.ok_messages(parsed).select(*O.IDENTITY, identity_key(*O.IDENTITY).alias("doc_id"))
            docs = message_documents(parsed, word_weights, index_name).join(ids, "doc_id")
            keyed_table.write_batch(docs.select("doc_id", "index_name", "body", *O.IDENTITY), documents, batch_id)
        finally:
            parsed.unpersist()

    stream = _topics(spark, data_dir, source_dir, source_glob, max_files_per_trigger)
    first = start_foreach_batch(stream, write_documents, join_path(base, "checkpoint", "documents"), trigger)
    if until_idle:
        finish(first)
    buckets = buckets or spark.sparkContext.defaultParallelism
    # A batch of documents that is written again has new files with the same rows.
    landed = spark.readStream.schema(f"{DOCUMENT}, batch_id long").option("ignoreMissingFiles", "true").parquet(documents).drop("batch_id")
    sender = SendWithRetries(make_transport, most_attempts, int(1000 * wait_seconds), remember_days * 86_400_000)
    sent = landed.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int")).groupBy("bucket")
    results = sent.transformWithStateInPandas(sender, OUTCOME, "Append", "ProcessingTime")
    def write_outcomes(batch: DataFrame, batch_id: int) -> None:
        keyed_table.write_batch(batch, outcomes, batch_id)

    # A query keeps the settings that it starts with; each bucket's state has a task of its own.
    own = {STATE_STORE: ROCKSDB, "spark.sql.shuffle.partitions": str(buckets)}
    before = {name: spark.conf.get(name) for name in own}
    for name, value in own.items():
        spark.conf.set(name, value)
    try:
        second = start_foreach_batch(results, write_outcomes, join_path(base, "checkpoint", "sending"), trigger)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)

    def all_ended() -> bool:
        if second.lastProgress is None:  # a run that goes on may still be writing its last batch again
            return False
        known = keyed_table.read_batches(spark, documents).select("doc_id").distinct()
        try:
            return known.join(read_outcomes(spark, base), "doc_id", "left_anti").isEmpty()
        except AnalysisException:  # no outcome has been written yet
            return False

    finish(second, until_idle=False, enough=all_ended if until_idle else lambda: not first.isActive)
    return read_outcomes(spark, base).select("doc_id", "result", "attempts")


def read_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """doc_id, result, attempts and error (null if created) of each document that was accepted or given up."""
    return keyed_table.read_current_rows(spark, join_path(base, "outcomes"), ["doc_id"])
