"""Array functions that are not built into Spark."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_CHUNK_SIZE = 64


def exclusive_scan(
    items: Column, initial: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Fold ``items`` from ``initial`` and return the accumulator state before each item.

    A growing array accumulator is copied at every step, which takes quadratic time. To keep it
    small, the input is chunked and only accumulates the states within one chunk, or the initial
    state of each chunk.
    """

    def scan(values: Column, initial_state: Column, merge_fn: Callable) -> Column:
        all_but_last = F.slice(values, 1, F.greatest(F.size(values) - 1, F.lit(0)))
        return F.aggregate(
            all_but_last,
            F.array(F.when(F.size(values) > 0, initial_state)),
            lambda acc, x: F.concat(acc, F.array(merge_fn(F.element_at(acc, -1), x))),
        )

    offsets = F.sequence(
        F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_CHUNK_SIZE)
    )
    chunks = F.transform(offsets, lambda offset: F.slice(items, offset, _CHUNK_SIZE))
    initial_states = scan(
        chunks, initial, lambda state, chunk: F.aggregate(chunk, state, merge)
    )
    states = F.flatten(
        F.zip_with(
            chunks, initial_states, lambda chunk, state: scan(chunk, state, merge)
        )
    )
    return F.slice(states, 1, F.size(items))
