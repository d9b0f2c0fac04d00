"""Publish output for external readers at a stable path that contains only the current version."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from tallyhouse.sources.files import Folder

SUPERSEDED = "_superseded"


@contextmanager
def replacing(parent: Folder, name: str) -> Iterator[Folder]:
    """Yield a staging path that replaces ``parent/name`` when the block exits without an error.

    The previous version is archived under ``parent/_superseded``. Readers never see a mix of versions, but the path
    is briefly missing between the two renames.
    """
    version = f"{name}-{uuid.uuid4().hex}"
    staging = parent / "_staging" / version
    current = parent / name
    backup = parent / SUPERSEDED / version
    yield staging
    if current.exists():
        current.move_to(backup)
    try:
        staging.move_to(current)
    except BaseException:
        if backup.exists() and not current.exists():
            backup.move_to(current)
        raise
