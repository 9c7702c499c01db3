"""Python worker state that is reused across tasks: a tokenizer and its cached results."""

import mmap
import os
from collections.abc import Callable, Hashable
from typing import Any, Generic, TypeVar

import pyarrow as pa
from pyspark.sql import SparkSession

from citydesk.errors import InputError

Built = TypeVar("Built")

# Limits for `BoundedCache`. With words as keys, a full cache uses about 100 MB.
CACHE_MAX_ENTRIES = 600_000
CACHE_MAX_KEY_LENGTH = 40

# `PackedCache` fits the same number of words with their token ids. Its index adds another third.
PACKED_CACHE_BYTES = 40 * CACHE_MAX_ENTRIES
_PACKED_BYTES_PER_SLOT = 12


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise InputError(f"Pass the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(folder, filename)


def release_memory() -> None:
    """Release unused Arrow memory to the OS, so the worker does not hold it in later stages."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


class WorkerSingleton(Generic[Built]):
    """An object built once per worker from a broadcast vocabulary file.

    The file only needs to exist on the driver, and its size is independent of the corpus.
    """

    def __init__(
        self, spark: SparkSession, content: bytes, build: Callable[[bytes], Built]
    ):
        self._slot = spark.sparkContext.broadcast({"content": content})
        self._build = build

    def get(self) -> Built:
        state = self._slot.value
        if "built" not in state:
            state["built"] = self._build(state["content"])
        return state["built"]


class BoundedCache(dict):
    """Size-limited cache of `compute` results for short strings.

    When full, it evicts the newest half, since frequent words tend to be seen first.
    """

    def __init__(
        self, compute: Callable[[Any], Any], capacity: int = CACHE_MAX_ENTRIES
    ):
        super().__init__()
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key: Hashable) -> Any:
        value = self._compute(key)
        if len(key) <= CACHE_MAX_KEY_LENGTH:
            if len(self) >= self._capacity:
                while len(self) > self._capacity // 2:
                    self.popitem()
            self[key] = value
        return value


class PackedCache:
    """Cache of `compute` results for short byte strings, packed into a fixed-size buffer.

    It is slower than `BoundedCache`, but uses a fraction of the memory per entry, and the whole
    buffer is returned to the OS when freed. A hash collision evicts the existing key, and the
    cache is cleared when the buffer is full.
    """

    def __init__(
        self, compute: Callable[[bytes], bytes], n_bytes: int = PACKED_CACHE_BYTES
    ):
        self._compute = compute
        self._entries = mmap.mmap(-1, n_bytes)
        self._n_slots = n_bytes // _PACKED_BYTES_PER_SLOT
        self._forget()

    def _forget(self) -> None:
        self._entries.seek(0)
        self._starts = memoryview(mmap.mmap(-1, 4 * self._n_slots)).cast("I")

    def __getitem__(self, key: bytes) -> bytes:
        slot = hash(key) % self._n_slots
        entries = self._entries
        if key_start := self._starts[slot]:
            key_end = key_start + entries[key_start - 2]
            if entries[key_start:key_end] == key:
                return entries[key_end : key_end + entries[key_start - 1]]
        value = self._compute(key)
        if len(key) + len(value) < 256:
            entry = b"%c%c%b%b" % (len(key), len(value), key, value)
            if entries.tell() + len(entry) > len(entries):
                self._forget()
            self._starts[slot] = entries.tell() + 2
            entries.write(entry)
        return value
