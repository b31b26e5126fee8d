"""Column expressions for hierarchical theme paths such as ``music/rock/indie``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

THEME_LEVELS = (1, 2, 3)


def extract_theme_paths(edges: Column) -> Column:
    """Extract non-empty theme paths from taxonomy edges, preserving order and duplicates. The result is never null."""
    theme_nodes = F.filter(
        edges["node"], lambda node: (node["type"] == "theme") & (node["path"] != "")
    )
    return F.coalesce(theme_nodes["path"], F.array().cast("array<string>"))


def depth(path: Column) -> Column:
    """Return the number of segments in a path."""
    return F.length(path) - F.length(F.replace(path, F.lit("/"))) + 1


def get_ancestor_path(path: Column, level: int) -> Column:
    """Truncate a path to its first ``level`` segments."""
    return F.substring_index(path, "/", level)


def parent(path: Column) -> Column:
    """Return the parent path, or null for a top-level theme."""
    return F.when(path.contains("/"), F.regexp_replace(path, r"/[^/]*\z", ""))


def extract_categories(themes: Column | str) -> Column:
    """Return the distinct top-level segments of an array of paths, in first-seen order."""
    return F.array_distinct(
        F.transform(themes, lambda path: get_ancestor_path(path, 1))
    )


def get_themes_at_level(themes: Column | str, level: int) -> Column:
    """Return the distinct ancestors at ``level``, skipping paths with fewer segments."""
    eligible_paths = F.filter(themes, lambda path: depth(path) >= level)
    return F.array_distinct(
        F.transform(eligible_paths, lambda path: get_ancestor_path(path, level))
    )


def to_theme_set(themes: Column | str = "themes") -> Column:
    """Deduplicate and sort an array of paths so that equal sets compare equal."""
    return F.sort_array(F.array_distinct(themes))
