"""Table maintenance to run between loads. These operations never delete files."""

from __future__ import annotations

from layered_mart.plans.warehouse import Run
from layered_mart.storage.files import Folder
from layered_mart.storage.table import Table

# Spark lists up to this many folders on the driver; above that, every read launches a listing job.
MAX_FOLDERS = 32


def compact(run: Run, table_name: str, most_folders: int = MAX_FOLDERS) -> int:
    """Compact a table or its partitions when fragmented by small loads; return the number of rows rewritten."""
    table = run.table(table_name)
    fragmented = [
        partition
        for partition in table.partitions()
        if len(table.folders([partition])) > most_folders
    ]
    if not fragmented:
        return 0
    with run.step(f"compact_{table_name}") as step:
        rows = table.with_defaults(table.read(fragmented), action="unchanged")
        step.rows = table.replace_partitions(
            rows, fragmented, clustered=len(fragmented) == 1
        )["unchanged"]
    return step.rows


def find_unreferenced_folders(table: Table) -> list[str]:
    """Return folders left by replaced data or aborted writes. Call only when no load is running.

    They are safe to delete once all queries that started before the table's last commit have finished.
    """

    def list_subfolders(path: str, prefix: str) -> list[str]:
        return [
            f"{path}/{name}"
            for name in Folder(table.spark, path).names()
            if name.startswith(prefix)
        ]

    referenced = set(table.folders())
    unreferenced = []
    referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
    for write_dir in list_subfolders(table.path, "write="):
        candidates = (
            list_subfolders(write_dir, f"{table.layout.partition[0]}=")
            if write_dir in referenced_parents
            else [write_dir]
        )
        unreferenced += [folder for folder in candidates if folder not in referenced]
    return unreferenced
