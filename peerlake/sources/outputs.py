"""Publishing output directories at fixed paths for downstream tools."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from peerlake.sources.files import Folder, join, unique_name

# Previous outputs are archived in this subdirectory, which Spark and Hadoop tools ignore.
REPLACED = "_replaced"

# Marker file that identifies an output as written by this library. It contains the run id.
_RUN_ID_FILE = "_edition"


@contextmanager
def publishing(target: Folder, names: Sequence[str]) -> Iterator[str]:
    """Yield a staging directory, and move its subdirectories `names` to `target` on success.

    They replace this library's previous outputs, which are archived under `REPLACED`. Any other
    path with one of those names raises `FileExistsError` before the block starts. If the block
    fails, `target` is left unchanged.
    """
    if conflicts := [
        name for name in names if target.has(name) and not _read_run_id(target, name)
    ]:
        raise FileExistsError(
            f"{target.path} already holds another tool's {', '.join(conflicts)}"
        )
    run_id = unique_name("export")
    staging = f"_{run_id}"
    try:
        yield join(target.path, staging)
        for name in names:
            target.create_text(join(staging, name, _RUN_ID_FILE), run_id)
        for name in names:
            if previous_run_id := _read_run_id(target, name):
                target.move(name, join(REPLACED, previous_run_id, name))
            target.move(join(staging, name), name)
    finally:
        target.remove(staging)


def get_common_run_id(folder: Folder, names: Sequence[str]) -> str | None:
    """Return the id of the run that published the named outputs, or None if all are external.

    Raises `ValueError` if the run ids differ, for example after an interrupted publish.
    """
    run_ids = {_read_run_id(folder, name) for name in names} - {None}
    if len(run_ids) > 1:
        raise ValueError(f"{folder.path} holds parts of different exports")
    return next(iter(run_ids), None)


def _read_run_id(folder: Folder, name: str) -> str | None:
    marker = join(name, _RUN_ID_FILE)
    return (
        folder.read_text(marker)
        if folder.has_folder(name) and folder.has(marker)
        else None
    )
