"""Running streams to completion over what has landed, with checkpoints."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame


def start_available(stream: DataFrame, folder: str, name: str, mode: str = "append", fmt: str = "parquet", options=None):
    """Start a streaming DataFrame into ``folder/name`` with a checkpoint; returns ``(query, path)``.

    The query processes what has landed and stops; several such queries can
    run at the same time and share the cluster.
    """
    path = os.path.join(folder, name)
    writer = (
        stream.writeStream.format(fmt)
        .outputMode(mode)
        .option("path", path)
        .option("checkpointLocation", os.path.join(folder, f"_checkpoint_{name}"))
    )
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    return writer.trigger(availableNow=True).start(), path


def run_available(stream: DataFrame, folder: str, name: str, mode: str = "append", fmt: str = "parquet", options=None) -> str:
    """Run a streaming DataFrame into ``folder/name`` with a checkpoint until it has caught up.

    Returns the output path. A second call with the same folder resumes from
    the checkpoint and processes only new input.
    """
    query, path = start_available(stream, folder, name, mode, fmt, options)
    query.awaitTermination()
    return path


def run_batches(df: DataFrame, folder: str, name: str, handler, mode: str = "append") -> None:
    """Run a stream through ``handler(batch_df, batch_id)`` until it has caught up."""
    (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", os.path.join(folder, f"_checkpoint_{name}"))
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def batch_folder(root: str, batch_id: int) -> str:
    """Per-batch output folder; rewriting it on a replayed batch keeps sinks idempotent."""
    return os.path.join(root, f"batch={batch_id}")
