"""A Spark data source that writes rows through a client that the caller supplies.

Batch and stream writes both work as Spark's own sinks do: tasks send their rows
and report how many, and a commit step on the driver accepts the write only when
every task has reported.  A task that runs again, or a batch that is replayed,
sends its rows again; stores keep one copy, as the rows carry stable keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql.datasource import DataSource, DataSourceStreamWriter, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from moodline.sinks.clients import Client


@dataclass
class Sent(WriterCommitMessage):
    """What a task reports to the commit step."""

    rows: int


class IncompleteWrite(RuntimeError):
    """Not every task has stored its rows."""


def client_source(name: str, make_client: Callable[[], Client], chunk_size: int = 500) -> type[DataSource]:
    """A data source to register with ``spark.dataSource``; ``format(name)`` then writes through the client.

    ``make_client`` is called once for each task.  The client gets ``chunk_size``
    rows a call and raises if it has not stored them all, which fails the task.
    """

    class Writer(DataSourceWriter, DataSourceStreamWriter):
        def write(self, iterator: Iterator[Row]) -> Sent:
            client, rows = make_client(), 0
            for chunk in batched(iterator, chunk_size):
                client(chunk)
                rows += len(chunk)
            return Sent(rows)

        def commit(self, messages: Sequence[Sent | None], batch_id: int | None = None) -> None:
            if any(message is None for message in messages):
                raise IncompleteWrite(f"{name}: {sum(m is None for m in messages)} of {len(messages)} tasks did not report")

        def abort(self, messages: Sequence[Sent | None], batch_id: int | None = None) -> None:
            """Rows already sent stay; the next attempt sends them again."""

    class ClientSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
            return Writer()

        def streamWriter(self, schema: StructType, overwrite: bool) -> DataSourceStreamWriter:
            return Writer()

    return ClientSource


def write_through(rows: DataFrame, name: str) -> None:
    """Store all rows through the registered source ``name``; returns when every task has reported."""
    rows.write.format(name).mode("append").save()
