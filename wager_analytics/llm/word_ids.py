"""Token ids of texts, put together from the ids of their words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def ids_of_words(texts: list[str], look_up: Callable[[list[str]], list[bytes]]) -> pa.BinaryArray:
    """For each text the joined ids of its words, which single spaces separate.

    ``look_up`` gives the packed ids of a list of different words.
    """
    words = pc.split_pattern(pa.array(texts, pa.string()), " ")
    numbered = words.flatten().dictionary_encode()
    ids = pa.array(look_up(numbered.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.binary()).take(numbered.indices)
    _, offsets, data = ids.buffers()
    ends = np.frombuffer(offsets, "<i4")[words.offsets.to_numpy()]
    return pa.BinaryArray.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), data])
