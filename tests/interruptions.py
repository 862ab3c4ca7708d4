"""Fault injection that simulates a process crash while publishing tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from fareline.sources.files import Folder


@contextmanager
def dying_after(moves: int) -> Iterator[None]:
    """Fail every folder move after the first `moves` calls, so that rollback fails too."""
    original_move = Folder.move_to
    call_counter = count()

    def move_or_fail(folder: Folder, target: Folder) -> None:
        if next(call_counter) >= moves:
            raise OSError("stopped by the test")
        original_move(folder, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="stopped by the test"
    ):
        patch.setattr(Folder, "move_to", move_or_fail)
        yield
