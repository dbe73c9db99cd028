"""Writing through a client that the caller supplies: a keyed store, a search index.

The client is made on the executors, once for each partition, and receives the
rows in chunks.  A task that runs again sends its rows again, so a client's
writes must be idempotent; the rows carry stable keys for that.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import batched

from pyspark.sql import DataFrame, Row

#: Takes one chunk of rows; raises when the chunk was not written.
Client = Callable[[Sequence[Row]], None]


def send_rows(rows: DataFrame, make_client: Callable[[], Client], chunk_size: int = 500) -> None:
    """Send every row through a client, ``chunk_size`` rows a call; a failed chunk fails the job."""

    def send(partition) -> None:
        client = make_client()
        for chunk in batched(partition, chunk_size):
            client(chunk)

    rows.foreachPartition(send)
