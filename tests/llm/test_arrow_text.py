import sys

import numpy as np
import pytest

from reelcat.llm.arrow_text import pieces


def resident_mb() -> float:
    with open("/proc/self/statm", encoding="ascii") as file:
        return int(file.read().split()[1]) * 4096 / 1e6


@pytest.mark.skipif(sys.platform != "linux", reason="reads /proc")
def test_freed_memory_goes_back_to_the_system():
    """A worker that has ended a task must not keep what it used beside the memory of the next one."""
    small = [np.ones(1000, np.uint8) for _ in range(200_000)]
    last = np.ones(1000, np.uint8)  # lies behind the others, so they are not given back by themselves
    full = resident_mb()
    del small
    assert not list(pieces([], "text"))
    assert resident_mb() < full - 100
    assert last.all()
