"""A crash-recoverable commit protocol for replacing files in a Parquet directory.

New files are written to a temporary directory outside the table. Once they are complete, it is
renamed to ``ready``, superseded files move to the table's history, and the new files move into the
table. A later run that finds ``ready`` resumes the commit. Committed files are never deleted.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from threading import RLock
from typing import Any
from uuid import uuid4

from tiffin.storage.files import ConcurrentWriteError, Location, StateFile

# Temporary partition column, used only to write each chunk of a load to separate files.
PIECE_COLUMN = "piece_"


class TableSwap:
    """Manages the staging area, load progress and history of ``<warehouse>/<table_name>``."""

    def __init__(self, warehouse: Location, table_name: str, read_only: bool) -> None:
        self._read_only = read_only
        # Other threads in the same run may read the table while it is being loaded.
        self._lock = RLock()
        self._table = warehouse / table_name
        self._history = warehouse / "history" / table_name
        self._work = warehouse / "loads" / table_name
        self._ready = self._work / "ready"
        self._progress = StateFile(self._work / "progress")

    def progress(self) -> tuple[int, dict[str, Any]]:
        """Complete any interrupted commit, then return the latest load's number and metadata."""
        with self._lock:
            if self._ready.exists():
                if self._read_only:
                    raise ConcurrentWriteError(
                        f"A load of {self._table.path} has not finished"
                    )
                self._finish(own=False)
            return self._progress.read()

    @contextmanager
    def draft(self) -> Iterator[Location]:
        """Yield a directory for ``new/[<partition>/]<piece>/``; delete it unless published."""
        draft_dir = self._work / f"draft-{uuid4().hex}"
        try:
            yield draft_dir
        finally:
            fs, draft_path = draft_dir.hadoop()
            fs.delete(draft_path, True)

    def publish(
        self, draft_dir: Location, superseded: Collection[str], metadata: dict[str, Any]
    ) -> None:
        """Commit the files in ``draft_dir``, replacing the table-relative ``superseded`` paths."""
        last_load_no, previous_metadata = self.progress()
        manifest = {
            "load_no": last_load_no + 1,
            "superseded": list(superseded),
            "notes": previous_metadata | metadata,
        }
        (draft_dir / "swap.json").write_text(json.dumps(manifest))
        with self._lock:
            draft_dir.publish_as(self._ready)
            self._finish(own=True)

    def _finish(self, own: bool) -> None:
        manifest = json.loads((self._ready / "swap.json").read_text())
        load_name = f"load-{manifest['load_no']:010d}"
        for name in manifest["superseded"]:
            if (self._table / name).exists():
                (self._table / name).move_to(self._ready / "old" / name)
        for name in (self._ready / "new").files():
            *partition_dirs, piece_dir, filename = name.split("/")
            target_path = "/".join(
                [
                    *partition_dirs,
                    f"{load_name}-{piece_dir.removeprefix(f'{PIECE_COLUMN}=')}-{filename}",
                ]
            )
            (self._ready / "new" / name).move_to(self._table / target_path)
        if self._progress.read()[0] < manifest["load_no"]:
            self._progress.write(manifest["load_no"], manifest["notes"])
        if own and not manifest["superseded"]:
            fs, ready_path = self._ready.hadoop()
            fs.delete(ready_path, True)
        else:
            self._ready.move_to(self._history / load_name)
