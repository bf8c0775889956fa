"""Jobs that search ``feature_frames`` for audio similar to ``signature_frames`` and for unknown recurring clips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clipwatch.operators.frames import frame_blocks
from clipwatch.operators.neighbours import nearest_frames
from clipwatch.operators.repeats import (
    extract_signatures,
    find_repeated_clips,
    unknown_clips,
)
from clipwatch.operators.signatures import modelled_sections
from clipwatch.plans._shared import read_labelled_frames
from clipwatch.session import output_folder, pin
from clipwatch.sources.inputs import InputSource, read_input
from clipwatch.sources.tables import write_table


def approx_nearest_frames(
    spark: SparkSession, data: InputSource, count: int = 5
) -> DataFrame:
    """Find each signature frame's approximate nearest neighbours in the archive to locate candidate plays."""
    blocks = frame_blocks(read_input(spark, data, "feature_frames"))
    neighbours = nearest_frames(
        blocks, modelled_sections(read_input(spark, data, "signature_frames")), count
    )
    return neighbours.select(
        "signature_id", "signature_idx", "rank", "series_id", "frame_idx", "distance"
    )


def discover_repeated_clips(
    spark: SparkSession,
    data: InputSource,
    out: str | None = None,
    min_plays: int = 3,
    min_landmarks: int = 3,
) -> DataFrame:
    """Discover jingles and adverts that recur across series but have no signature yet.

    Returns one row per clip, with its play count and the location of a representative play. Writes that
    play's frames to ``proposed_signatures``, ready to be appended to ``signature_frames``. A play must share at least
    ``min_landmarks`` landmarks (abrupt audio changes) with other plays; increase it if common phrases are proposed.
    """
    out = output_folder(spark, out)
    plays = pin(
        find_repeated_clips(read_labelled_frames(spark, data), min_plays, min_landmarks)
    )
    clips = write_table(unknown_clips(plays, min_plays), f"{out}/discovered_clips")
    write_table(
        extract_signatures(read_input(spark, data, "feature_frames"), clips),
        f"{out}/proposed_signatures",
    )
    return clips
