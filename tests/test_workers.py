"""Test resource caching on Python workers across tasks and queries."""

import gc
import weakref
from types import SimpleNamespace

from mapweave.functions.batch import WorkerResource

FAKE_SESSION = SimpleNamespace(
    sparkContext=SimpleNamespace(broadcast=lambda value: SimpleNamespace(value=value))
)


class Cyclic:
    def __init__(self, data):
        self.data, self.itself = data, self


def test_resource_is_built_once():
    resource = WorkerResource(FAKE_SESSION, 1, Cyclic)
    assert resource.get() is resource.get()


def test_previous_query_resource_is_freed_before_next_is_built():
    gc.disable()
    try:
        previous_ref = weakref.ref(WorkerResource(FAKE_SESSION, 1, Cyclic).get())
        assert WorkerResource(FAKE_SESSION, 2, lambda _: previous_ref() is None).get()
    finally:
        gc.enable()
