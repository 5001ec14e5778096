"""Resumable job stages: a stage is skipped if its outputs are committed and up to date."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence

from shelfcast import storage
from shelfcast.sources.outputs import OutputFolder

logger = logging.getLogger(__name__)


def run_stage(
    folder: OutputFolder,
    input_paths: Sequence[str],
    output_tables: Sequence[str],
    stage_fn: Callable[[], object],
) -> None:
    """Call ``stage_fn`` unless it has already built ``output_tables`` from ``input_paths``.

    A completion marker is written only after all outputs are committed. Its name is a hash of the
    input and output fingerprints at that time, so a stage reruns if it was interrupted or if any
    input or output has since been modified.
    """
    spark = folder.spark

    def get_marker_path() -> str:
        paths = (*input_paths, *map(folder.path_of, output_tables))
        state = " ".join(
            [*output_tables, *(storage.fingerprint(spark, path) for path in paths)]
        )
        return folder.path_of(f"_finished/{hashlib.sha256(state.encode()).hexdigest()}")

    if all(map(folder.has, output_tables)) and storage.exists(spark, get_marker_path()):
        logger.info("keeping %s from an earlier run", ", ".join(output_tables))
        return
    stage_fn()
    storage.touch(spark, get_marker_path())
