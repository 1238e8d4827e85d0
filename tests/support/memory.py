"""Helpers to simulate a memory-limited Python worker and record the batches that workers receive."""

import os
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

from pyspark import TaskContext

from halfmile.functions import vertices


class Batch(NamedTuple):
    task: int
    worker: int
    nbytes: int


def limit_unpacked_shape_bytes(monkeypatch, *modules, max_bytes: int = 1_000) -> None:
    """Patch `modules` to raise MemoryError when a task unpacks multiple shapes totalling more than `max_bytes`."""
    original_edges_of = vertices.edges_of

    def limited_edges_of(shapes):
        if len(shapes) > 1 and shapes.nbytes > max_bytes:
            raise MemoryError(f"{shapes.nbytes} bytes of shapes at once")
        return original_edges_of(shapes)

    monkeypatch.setattr(vertices, "BYTES_AT_ONCE", max_bytes, raising=False)
    for module in modules:
        monkeypatch.setattr(module, "edges_of", limited_edges_of)


def record_batches(monkeypatch, log_path: Path, *modules) -> Callable[[], list[Batch]]:
    """Log each Arrow batch that `modules` slice within their tasks, and return a function that reads the log."""
    original_in_slices = vertices.in_slices

    def logged_in_slices(batches):
        for batch in batches:
            with log_path.open("a") as log_file:
                log_file.write(
                    f"{TaskContext.get().taskAttemptId()} {os.getpid()} {batch.nbytes}\n"
                )
            yield from original_in_slices([batch])

    for module in modules:
        monkeypatch.setattr(module, "in_slices", logged_in_slices)
    return lambda: [
        Batch(*map(int, line.split())) for line in log_path.read_text().splitlines()
    ]
