"""Replace directories by writing to a staging location and renaming it.

Spark's overwrite mode clears the target first, so a failed job loses data and a job cannot read
the data it replaces. Here, new data is staged in a sibling directory and renamed into place. The
old directory is deleted only if this application wrote it; otherwise it moves to ``_superseded``.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from orderlake.sources.filesystem import Location
from orderlake.sources.scratch import is_scratch

SUPERSEDED = "_superseded"

# The file listing of each directory when this application committed it. Spark generates unique
# file names for every job, so a changed listing reveals a later write.
_WRITTEN_FOLDERS: dict[str, list[str]] = {}


@contextmanager
def drafting(target: Location) -> Iterator[Location]:
    """Yield a hidden staging path next to ``target`` and delete it on exit unless renamed."""
    staging_dir = target.draft()
    try:
        yield staging_dir
    finally:
        staging_dir.remove()


def _files(folder: Location) -> list[str]:
    return [name for name in folder.names() if "=" not in name]


def claim(folder: Location) -> None:
    """Record a directory and all its partitions as just written by this application."""
    if not is_scratch(folder.path):
        _WRITTEN_FOLDERS[folder.path] = _files(folder)
        for partition in folder.partitions():
            claim(folder / partition)


def _is_written_by_app(folder: Location) -> bool:
    """Return whether this application wrote a directory and no other writer has modified it."""
    unchanged = folder.path in _WRITTEN_FOLDERS and _WRITTEN_FOLDERS[
        folder.path
    ] == _files(folder)
    return unchanged and all(
        _is_written_by_app(folder / partition) for partition in folder.partitions()
    )


def rename_folder(folder: Location, target: Location) -> None:
    """Rename a directory, preserving the record of whether this application wrote it."""
    written_by_app = _is_written_by_app(folder)
    folder.rename(target)
    _WRITTEN_FOLDERS.pop(folder.path, None)
    if written_by_app:
        claim(target)


def retire(folder: Location, root: Location) -> None:
    """Delete or archive a directory under ``root``, if it exists."""
    if not folder.exists():
        return
    if is_scratch(folder.path) or _is_written_by_app(folder):
        folder.remove()
    else:
        (root / SUPERSEDED).make_folder()
        archive_name = folder.path.removeprefix(f"{root.path}/").replace("/", ".")
        folder.rename(root / SUPERSEDED / f"{archive_name}.{uuid.uuid4().hex}")
    _WRITTEN_FOLDERS.pop(folder.path, None)


def replace_folder(source: Location, target: Location, root: Location) -> None:
    """Delete or archive ``target``, then rename the fully written ``source`` into place.

    A reader that finds ``target`` missing may already have completed the rename.
    """
    if source.exists():
        retire(target, root)
    if source.exists():
        source.rename(target)
    claim(target)
