"""Run a pipeline of stages with checkpoints so that an interrupted run can resume.

Each stage's output is written to Parquet and read back by the next stage. A stage is complete once
Spark writes its `_SUCCESS` marker. Incomplete output is left in place, and the next attempt writes
to a sibling directory.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession

from tierflow.errors import RunStateError
from tierflow.runtime.files import Directory, hash_input_paths
from tierflow.runtime.scratch import scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
SUCCESS_MARKER = "_SUCCESS"
RUN_METADATA_FILE = "_run.json"

log = logging.getLogger(__name__)


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], data_dir: str, target: str
) -> DataFrame:
    """Run the stages on `documents` in `data_dir`, skipping those already complete in `target`.

    Raises `RunStateError` if the target was initialized with different input files or stages. Each
    stage's scratch space is released as soon as its output is written.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    metadata = {"input": hash_input_paths(docs), "stages": [name for name, _ in stages]}
    _init_or_validate_target(Directory(spark, target), metadata)
    for name, stage in stages:
        stage_dir = _resolve_stage_directory(spark, f"{target}/{name}")
        if not stage_dir.exists():
            with scratch_scope():
                stage(spark, docs, data_dir).write.parquet(stage_dir.path)
        log.info("The result of %s is in %s", name, stage_dir.path)
        docs = spark.read.parquet(stage_dir.path)
    return docs


def _init_or_validate_target(target: Directory, metadata: dict) -> None:
    names = target.names()
    if all(name.startswith(".") for name in names):
        target.write_text(RUN_METADATA_FILE, json.dumps(metadata))
    elif (
        RUN_METADATA_FILE not in names
        or json.loads(target.read_text(RUN_METADATA_FILE)) != metadata
    ):
        raise RunStateError(
            f"{target.path} is not from this input and these stages; name another"
        )


def _resolve_stage_directory(spark: SparkSession, base_path: str) -> Directory:
    paths = chain([base_path], (f"{base_path}_try{attempt}" for attempt in count(2)))
    candidates = (Directory(spark, path) for path in paths)
    return next(d for d in candidates if not d.exists() or SUCCESS_MARKER in d.names())
