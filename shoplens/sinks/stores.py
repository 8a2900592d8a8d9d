"""Per-partition writers for external stores.

Each task opens one client from a factory, writes its rows in bulk and closes
the client, so the number of connections follows the parallelism, never the
row count.  A failed task is retried by Spark and writes its rows again, which
is why every writer here is idempotent (keyed hash fields, documents by id) or
explicitly at-least-once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame


def _for_each_partition(df: DataFrame, client_factory: Callable, write: Callable) -> None:
    def run(rows: Iterable) -> None:
        client = client_factory()
        try:
            write(client, rows)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    df.foreachPartition(run)


def write_hash_fields(df: DataFrame, hash_name: str, field: str, value: str,
                      client_factory: Callable, batch_size: int = 500) -> None:
    """Set ``hash_name[field] = value`` for every row; the last write per field wins.

    The client needs ``hset_many(hash_name, mapping)``.
    """
    if not hash_name:
        raise ValueError("a hash name is required")

    def write(client, rows):
        pending = {}
        for r in rows:
            pending[r[field]] = r[value]
            if len(pending) >= batch_size:
                client.hset_many(hash_name, pending)
                pending = {}
        if pending:
            client.hset_many(hash_name, pending)

    _for_each_partition(df.select(field, value), client_factory, write)


def index_documents(df: DataFrame, index: str, client_factory: Callable, id_col: str = "doc_id",
                    doc_col: str = "document", batch_size: int = 500) -> None:
    """Bulk-index documents by id; re-indexing replaces a document, so replays do not duplicate.

    The client needs ``bulk_index(index, [(doc_id, json_text), ...])``.
    """

    def write(client, rows):
        batch = []
        for r in rows:
            batch.append((r[id_col], r[doc_col]))
            if len(batch) >= batch_size:
                client.bulk_index(index, batch)
                batch = []
        if batch:
            client.bulk_index(index, batch)

    _for_each_partition(df.select(id_col, doc_col), client_factory, write)


class BufferedDelivery:
    """Deliver rows in groups of ``threshold``; the pending group is kept until it is
    delivered and the remainder is flushed at the end of the task.

    If a delivery fails the pending group stays buffered and is retried; when
    the task itself fails, Spark re-runs it and the groups are delivered again
    (at-least-once).
    """

    def __init__(self, send: Callable[[list], None], threshold: int = 10, retries: int = 3):
        self.send = send
        self.threshold = threshold
        self.retries = retries
        self.pending: list = []
        self.delivered_groups = 0

    def _deliver(self) -> None:
        for attempt in range(self.retries + 1):
            try:
                self.send(list(self.pending))
                break
            except Exception:
                if attempt == self.retries:
                    raise
        self.pending = []
        self.delivered_groups += 1

    def add(self, row) -> None:
        self.pending.append(row)
        if len(self.pending) >= self.threshold:
            self._deliver()

    def flush(self) -> None:
        if self.pending:
            self._deliver()


def deliver_buffered(df: DataFrame, client_factory: Callable, threshold: int = 10) -> None:
    """Send every partition's rows to ``client.send(rows)`` in groups of ``threshold``."""

    def write(client, rows):
        buf = BufferedDelivery(client.send, threshold)
        for r in rows:
            buf.add(r)
        buf.flush()

    _for_each_partition(df, client_factory, write)
