"""Helpers that reduce Python task overhead for workloads made up of thousands of short jobs."""

import functools
import gc
import pickle
from collections.abc import Callable, Iterable

from pyspark import RDD

# A worker receives its function and then its input. If both are small, TCP delays the input by 40 ms until the
# function is acknowledged. Padding the function beyond one packet triggers an immediate ACK.
_PACKET_PADDING = bytes(2**16)
# The C allocator reuses freed memory up to the size of the largest block freed so far, if that was under 32 MB.
_REUSED_BYTES = 31 * 2**20


def map_partitions(rdd: RDD, func: Callable[..., Iterable], *args: object) -> RDD:
    """Apply `func(*args, partition)` to each partition. `func` must be importable on the executors.

    It is pickled by reference, since shipping its code and dependencies can take longer than the job itself.
    """
    call = pickle.dumps(functools.partial(func, *args))
    return rdd.mapPartitionsWithIndex(functools.partial(_run, call, _PACKET_PADDING))


def _run(call: bytes, _filler: bytes, _task_no: int, partition: Iterable) -> Iterable:
    _tune_worker_memory()
    return pickle.loads(call)(partition)


@functools.cache
def _tune_worker_memory() -> None:
    """Reduce garbage collection and allocation overhead, once per worker.

    Workers run GC after each task, and scanning all loaded modules can take longer than the task itself.
    So can requesting new memory from the OS for every large array.
    """
    gc.collect()
    gc.freeze()
    bytes(_REUSED_BYTES)
