"""Column expressions for the raw steps in the API's schedule grid: shows, tracks and blank fillers.

A step has no type field. Its type is inferred from which keys are present, even if null, and defaults apply only to
missing keys. These fields are therefore read as variants, which distinguish a JSON null from a missing key.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aircheck.functions.content import BLANK, MUSIC, SHOW
from aircheck.functions.json import is_non_empty_object, extract_string
from aircheck.functions.times import from_epoch

STEP_SCHEMA = "struct<id: variant, start: bigint, end: bigint, title: variant, track: variant, diffusion: variant>"
TAXONOMIES_SCHEMA = (
    "struct<edges: array<struct<node: struct<path: string, type: string>>>>"
)

# Used for blank steps that have no title key.
DEFAULT_TITLE = "Unknown"


def content_type(step: Column) -> Column:
    """Return ``show`` if the step has a diffusion key, else ``music`` if it has a track key, else ``blank``."""
    return (
        F.when(step["diffusion"].isNotNull(), SHOW)
        .when(step["track"].isNotNull(), MUSIC)
        .otherwise(BLANK)
    )


def is_document(step: Column) -> Column:
    """Return whether a grid element produces a document. Null steps and shows without content do not."""
    return step.isNotNull() & (
        step["diffusion"].isNull() | is_non_empty_object(step["diffusion"])
    )


def step_id(step: Column) -> Column:
    """Return the step id, or an empty string if the key is missing."""
    return _text_or_default(step["id"], "")


def blank_title(step: Column) -> Column:
    """Return the title of a blank step, or null for shows and tracks."""
    return F.when(
        content_type(step) == BLANK, _text_or_default(step["title"], DEFAULT_TITLE)
    )


def bound(epoch_seconds: Column) -> Column:
    """Convert a step's start or end to a timestamp. The API sends 0 for an unknown time, which becomes null."""
    return F.when(epoch_seconds != 0, from_epoch(epoch_seconds))


def _text_or_default(value: Column, default: str) -> Column:
    return F.when(value.isNull(), default).otherwise(extract_string(value))
