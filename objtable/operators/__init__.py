"""Operators over object tables and the building blocks the jobs share."""

from objtable.operators.objects import (
    INVENTORY,
    STORE,
    Folder,
    Layout,
    build_objects,
    check_unique,
    conflicts,
    cp,
    ls,
    mv,
    rebased,
    rm,
    sync,
    sync_plan,
)

__all__ = [
    "INVENTORY", "STORE", "Folder", "Layout", "build_objects", "check_unique", "conflicts", "cp", "ls", "mv",
    "rebased", "rm", "sync", "sync_plan",
]
