"""Registry of fitted models, stored under ``models/<name>/<version>/<timestamp>`` in an output directory."""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from meterworks.runtime import generate_unique_name
from meterworks.sources.outputs import Outputs

DEFAULT_VERSION = "1.0.0"
MODELS_DIR = "models"

_MANIFEST_FILE = "manifest.json"
_STAGED_MANIFEST_FILE = "staged.json"
_VERSION_PATTERN = re.compile(r"\w[\w.+-]*")


def publish_staged_model(outputs: Outputs, model_dir: str) -> None:
    """Make a staged model visible to ``load_model`` with a single rename of its manifest."""
    outputs.files.move(
        outputs.path(f"{model_dir}/{_STAGED_MANIFEST_FILE}"),
        outputs.path(f"{model_dir}/{_MANIFEST_FILE}"),
    )


def _get_version_dir(name: str, version: str) -> str:
    if not _VERSION_PATTERN.fullmatch(version):
        raise ValueError(
            f"A model version is made of letters, digits, dots and dashes, got {version!r}"
        )
    return f"{MODELS_DIR}/{name}/{version}"
