"""A minimal acyclic finite-state transducer (FST) mapping words to token ids (Mihov and Maurel, 2001).

Words with a common prefix share arcs. Each id is emitted on the earliest arc that determines it, so common
suffixes with the same remaining output share states as well. Arcs are stored in a single Arrow table, sorted by
state and label, and read directly from a memory map.
"""

import itertools
from collections.abc import Mapping, Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from fleetgauge.llm.arrays import (
    find_sorted,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from fleetgauge.llm.texts import to_byte_buffer

END_OF_WORD = 256
LABELS = END_OF_WORD + 1
ARC_SCHEMA = pa.schema(
    {"key": pa.int64(), "target": pa.int32(), "output": pa.list_(pa.uint32())}
)


def compile_transducer(ids_by_word: Mapping[str, Sequence[int]]) -> pa.RecordBatch:
    """Build the arc table, keyed by `state * LABELS + label`. The last state is the start state."""
    states: dict[tuple, int] = {(): 0}

    def build_state(entries: list[tuple], depth: int, n_emitted: int) -> int:
        """Get or create the state for sorted entries sharing their first `depth` labels and `n_emitted` ids."""
        arcs = []
        for label, group in itertools.groupby(
            entries, key=lambda entry: entry[0][depth]
        ):
            group = list(group)
            output_prefix = (
                group[0][1]
                if len(group) == 1
                else commonprefix([ids for _, ids in group])
            )
            target = (
                0
                if label == END_OF_WORD
                else build_state(group, depth + 1, len(output_prefix))
            )
            arcs.append((label, target, output_prefix[n_emitted:]))
        return states.setdefault(tuple(arcs), len(states))

    build_state(
        sorted(
            ((*word.encode(), END_OF_WORD), tuple(ids))
            for word, ids in ids_by_word.items()
        ),
        0,
        0,
    )
    rows = [
        (state * LABELS + label, target, ids)
        for arcs, state in states.items()
        for label, target, ids in arcs
    ]
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(ARC_SCHEMA)))


class Transducer:
    def __init__(self, arcs: pa.RecordBatch):
        self._keys = arcs["key"].to_numpy()
        self._targets = arcs["target"].to_numpy()
        self._outputs = arcs["output"]
        self._start = self._keys[-1] // LABELS if len(arcs) else 0

    @classmethod
    def mapped(cls, path: str) -> "Transducer":
        """Memory-map a transducer from an Arrow file, so all processes on a host share its pages."""
        return cls(pa.ipc.open_file(pa.memory_map(path)).get_batch(0))

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of accepted words and their token ids. Vectorized across words, one byte per step."""
        data, offsets = to_byte_buffer(words)
        labels = np.insert(data.astype(np.uint16), offsets[1:], END_OF_WORD)
        offsets = offsets + np.arange(len(offsets))
        arc_indices = np.full(len(labels), -1, np.int32)

        positions = offsets[:-1]
        states = np.full(len(words), self._start)
        while len(positions):
            found, arcs = find_sorted(
                self._keys, states.astype(np.int64) * LABELS + labels[positions]
            )
            positions = positions[found]
            arc_indices[positions] = arcs
            has_next = labels[positions] != END_OF_WORD
            positions = positions[has_next] + 1
            states = self._targets[arcs[has_next]]

        accepted = arc_indices[offsets[1:] - 1] >= 0
        lengths = np.diff(offsets)[accepted]
        outputs = self._outputs.take(
            arc_indices[concat_ranges(offsets[:-1][accepted], lengths)]
        )
        return accepted, to_list_array(
            outputs.flatten(), outputs.offsets.to_numpy()[lengths_to_offsets(lengths)]
        )
