"""Tile path handling as Column expressions: stems, folders, suffixes, output names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A file is a tile when its name ends in .las or .laz, in any letter case.
TILE_SUFFIX_PATTERN = r"(?i)\.la[sz]$"


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def is_tile_path(path) -> Column:
    return _c(path).rlike(TILE_SUFFIX_PATTERN)


def folder(path) -> Column:
    """Everything before the last '/', or '' for a path without one."""
    return F.regexp_extract(_c(path), r"^(.*)/[^/]*$", 1)


def file_name(path) -> Column:
    return F.regexp_extract(_c(path), r"([^/]*)$", 1)


def stem(path) -> Column:
    """Last path component without its final suffix, case kept."""
    name = file_name(path)
    return F.when(name.rlike(r".\.[^.]*$"), F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)


def suffix(path) -> Column:
    """Final suffix without the dot, in lower case."""
    return F.lower(F.regexp_extract(file_name(path), r"\.([^.]*)$", 1))


def sort_key(path) -> Column:
    """Key that orders paths component by component, a prefix path first.

    Spark compares strings as byte strings and arrays element by element with the
    shorter array first on a common prefix, which is exactly path-component order.
    """
    return F.split(_c(path), "/")


def output_path(out_root: str, folder_col, stem_col, name_suffix) -> Column:
    """'<out_root>/<folder>/<stem>_<suffix>.tif', with no doubled '/' for an empty folder."""
    sfx = name_suffix if isinstance(name_suffix, Column) else F.lit(name_suffix)
    f = _c(folder_col)
    prefix = F.when(f == "", F.lit(out_root + "/")).otherwise(F.concat(F.lit(out_root + "/"), f, F.lit("/")))
    return F.concat(prefix, _c(stem_col), F.lit("_"), sfx, F.lit(".tif"))
