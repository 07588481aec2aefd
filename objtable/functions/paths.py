"""Column expressions for object names and folder prefixes.

Names compare byte for byte: ``startswith`` on a Spark string compares the
UTF-8 bytes, so case matters and ``%``, ``_`` and ``*`` are ordinary
characters. ``LIKE``, regular expressions and ``replace`` are never used on
names, because they would treat parts of a prefix as patterns or rewrite
later occurrences of it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_LEN = 2**31 - 1


def check_prefix(prefix: str, *, allow_empty: bool = False, what: str = "prefix") -> str:
    """A folder prefix is a literal string ending in '/'; '' only where allowed."""
    if not isinstance(prefix, str):
        raise ValueError(f"{what} must be a string, got {type(prefix).__name__}")
    if prefix == "":
        if allow_empty:
            return prefix
        raise ValueError(f"{what} '' would select everything and is not allowed here")
    if not prefix.endswith("/"):
        raise ValueError(f"{what} {prefix!r} must end in '/'")
    return prefix


def overlapping(a: str, b: str) -> bool:
    """True when one prefix lies inside the other."""
    return a.startswith(b) or b.startswith(a)


def check_disjoint(src: str, dst: str, same_namespace: bool = True) -> None:
    if same_namespace and overlapping(src, dst):
        raise ValueError(f"source {src!r} and destination {dst!r} overlap")


def under(name: Column | str, prefix: str) -> Column:
    """Byte-for-byte prefix test; '' matches every name."""
    col = F.col(name) if isinstance(name, str) else name
    if prefix == "":
        return F.lit(True)
    return col.startswith(prefix)


def after_prefix(name: Column | str, prefix: str) -> Column:
    """The part of a name after a prefix it is known to start with."""
    col = F.col(name) if isinstance(name, str) else name
    if prefix == "":
        return col
    return col.substr(F.lit(len(prefix) + 1), F.lit(_MAX_LEN))


def rebase(name: Column | str, src: str, dst: str) -> Column:
    """Replace the leading ``src`` of a name with ``dst``."""
    return F.concat(F.lit(dst), after_prefix(name, src))


def rebase_col(name: Column | str, src: Column, dst: Column) -> Column:
    """As :func:`rebase`, with per-row prefixes (batches of requests)."""
    col = F.col(name) if isinstance(name, str) else name
    return F.concat(dst, col.substr(F.length(src) + 1, F.lit(_MAX_LEN)))


def immediate_child(name: Column | str, prefix: str) -> tuple[Column, Column]:
    """(child name, is_prefix) one level below ``prefix``.

    With rest = name after prefix: if rest holds '/', the child is the folder
    prefix + rest up to and including its first '/'; otherwise the name itself.
    """
    rest = after_prefix(name, prefix)
    col = F.col(name) if isinstance(name, str) else name
    has_slash = F.instr(rest, "/") > 0
    child = F.when(
        has_slash, F.concat(F.lit(prefix), F.substring_index(rest, "/", 1), F.lit("/"))
    ).otherwise(col)
    return child, has_slash


def folder_prefixes(name: Column | str) -> Column:
    """Every folder prefix of a name: the name up to and including each of its '/'.

    'a/b/c' gives ['a/', 'a/b/']; 'a//c' gives ['a/', 'a//'].
    """
    col = F.col(name) if isinstance(name, str) else name
    n = F.length(col) - F.length(F.replace(col, F.lit("/"), F.lit("")))
    return F.when(
        n >= 1,
        F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                    lambda i: F.concat(F.call_function("substring_index", col, F.lit("/"), i), F.lit("/"))),
    ).otherwise(F.array().cast("array<string>"))


def top_folder(name: Column | str) -> Column:
    """Text up to and including the first '/', null when the name has none."""
    col = F.col(name) if isinstance(name, str) else name
    return F.when(F.instr(col, "/") > 0, F.concat(F.substring_index(col, "/", 1), F.lit("/")))


def extension(name: Column | str) -> Column:
    """Lower-cased text after the last '.' of the last path segment; '' when none."""
    col = F.col(name) if isinstance(name, str) else name
    segment = F.substring_index(col, "/", -1)
    return F.when(
        F.instr(segment, ".") > 0, F.lower(F.substring_index(segment, ".", -1))
    ).otherwise(F.lit(""))
