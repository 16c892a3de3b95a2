"""Calling a caller's model from inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any, NamedTuple

RefusalErrors = tuple[type[Exception], ...]


class Outcome(NamedTuple):
    """What a model made of one item: a result, or the error with which it refused the item."""

    result: Any
    error: str | None


def call_in_batches(
    model: Callable[[list], Sequence],
    items: list,
    batch_size: int,
    refusals: RefusalErrors = (),
) -> Iterator[Outcome]:
    """One outcome per item, in order. A refused batch is tried item by item, so one bad item fails alone.

    Only the `refusals` are an item's fault. Any other error, such as a timeout or a rate limit, is raised at once.
    """
    for start in range(0, len(items), batch_size):
        batch = items[start : start + batch_size]
        try:
            results = list(model(batch))
        except refusals as error:
            if len(batch) == 1:
                yield Outcome(None, f"{type(error).__name__}: {error}")
            else:
                yield from call_in_batches(model, batch, 1, refusals)
        else:
            if len(results) != len(batch):
                raise RuntimeError(
                    f"The model gave {len(results)} results for {len(batch)} inputs"
                )
            yield from (Outcome(result, None) for result in results)
